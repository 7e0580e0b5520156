"""Personal data in whole texts: fixed patterns and a semi-Markov random field.

The patterns find emails, IP addresses, payment cards and phone numbers in
their usual form.  A semi-Markov conditional random field then looks at the
text around digits and mail signs for unusual forms.  It scores whole candidate
segments (their shape, digit groups, checksum and the word before), and dynamic
programming over segments of bounded length chooses boundaries and kinds
together.  It is trained on pattern matches from the corpus itself, as written
and rewritten the way people avoid the usual form.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dramwatch.llm.spans import SPAN_TYPE
from dramwatch.llm.texts import whole_text
from dramwatch.operators.topk import top_k

KINDS = ("email", "ip", "card", "phone")

# A match starts at the start of a run of characters that could begin it, or
# where the last match ended; other starts in the run can't match if that one
# doesn't.  This keeps the search linear in very long runs.
_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": (r"[0-9]", r"[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"),
    "card": (r"[0-9]", r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": (None, r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_NEEDS = {"email": "@", "phone": "+"}   # a text without it has no match
_STARTS = {k: re.compile(p) for k, (_, p) in _PATTERNS.items()}
_SEARCH = {k: re.compile(f"(?<!{run}){p}" if run else p) for k, (run, p) in _PATTERNS.items()}


def luhn(digits: str) -> bool:
    """Whether a digit string passes the payment-card checksum."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _valid(kind: str, match: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in match.split("."))
    digits = re.sub("[^0-9]", "", match)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 8 <= len(digits) <= 15


def pattern_matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping matches of one kind that pass its checks."""
    if _NEEDS.get(kind, "") not in text:
        return
    at, begins, search = 0, _STARTS[kind].match, _SEARCH[kind].search
    while m := (at and begins(text, at)) or search(text, at):
        at = m.end()
        if _valid(kind, m[0]):
            yield m.span()


# -- the random field ----------------------------------------------------------

MAX_TOKENS = 20          # longest segment that can be an entity
CONTEXT = 40             # characters around a trigger that belong to its region
_TRIGGER = re.compile(r"[0-9@]+|\(at\)|\[at\]|\bdot\b")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s|.", re.S)
Segment = tuple[int, int, list[str]]


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around digits and mail signs; the rest can't hold an entity."""
    start = end = -1
    for m in _TRIGGER.finditer(text):
        if start >= 0 and m.start() - end > 2 * CONTEXT:
            yield max(0, start - CONTEXT), min(len(text), end + CONTEXT)
            start = -1
        if start < 0:
            start = m.start()
        end = m.end()
    if start >= 0:
        yield max(0, start - CONTEXT), min(len(text), end + CONTEXT)


def _shape(token: str) -> str:
    if token[0].isdigit():
        return "9"
    return token if token in ("at", "dot") or not token[0].isalpha() else "a"


def segments(text: str) -> tuple[list[tuple[int, int]], list[Segment]]:
    """Tokens of a region and its candidate entities with the features of each whole span."""
    spans = [m.span() for m in _TOKEN.finditer(text)]
    words = [text[a:b] for a, b in spans]
    shapes = [_shape(w) for w in words]
    found: list[Segment] = []
    for i, first in enumerate(shapes):
        if first not in ("9", "a", "+", "(") or i and shapes[i - 1] in ("9", "@"):
            continue
        before = next((w.lower() for w in reversed(words[max(0, i - 4):i]) if w[0].isalpha()), "")
        shape, groups = "", []
        for j in range(i, min(len(words), i + MAX_TOKENS)):
            if words[j] == "\n":
                break
            shape += shapes[j]
            if shapes[j] == "9":
                groups.append(len(words[j]))
            elif shapes[j] != "a":
                continue
            digits = sum(groups)
            if digits < 7 and not re.search(r"@|\bat\b|\(at\)|\[at\]", text[spans[i][0]:spans[j][1]]):
                continue
            if j + 1 < len(shapes) and shapes[j + 1] in ("9", "@"):
                continue
            form = re.sub(r"(?:a|9)(?:[._-]?(?:a|9))*", "w", shape)
            letters = "a" in shape or "at" in shape
            features = ["any", f"digits={digits}", f"form={form}" if letters else f"shape={shape}",
                        f"letters={letters}"]
            if not letters:
                features += ["groups=" + "-".join(map(str, groups)), f"before={before}"]
                if 16 <= digits <= 19:
                    features.append(f"luhn={luhn(re.sub('[^0-9]', '', text[spans[i][0]:spans[j][1]]))}")
            found.append((i, j + 1, features))
    return spans, found


Weights = dict[str, dict[str, float]]


def _scores(found: list[Segment], weights: Weights) -> list[tuple[int, int, str, float, list[str]]]:
    return [(i, j, kind, sum(w.get(f, 0.0) for f in features), features)
            for i, j, features in found for kind, w in weights.items()]


def best_segments(text: str, weights: Weights) -> list[tuple[str, int, int]]:
    """The most probable set of entities of a region, by dynamic programming over segment ends."""
    spans, found = segments(text)
    ending = defaultdict(list)
    for i, j, kind, score, _ in _scores(found, weights):
        if score > 0:
            ending[j].append((i, kind, score))
    best, how = [0.0] * (len(spans) + 1), [None] * (len(spans) + 1)
    for j in range(1, len(spans) + 1):
        best[j] = best[j - 1]
        for i, kind, score in ending[j]:
            if best[i] + score > best[j]:
                best[j], how[j] = best[i] + score, (i, kind)
    out, j = [], len(spans)
    while j > 0:
        if how[j]:
            i, kind = how[j]
            out.append((kind, spans[i][0], spans[j - 1][1]))
            j = i
        else:
            j -= 1
    return out[::-1]


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def train(examples: list[tuple[str, list[tuple[str, int, int]]]], epochs: int = 6,
          rate: float = 0.5, decay: float = 1e-3) -> Weights:
    """Fit segment weights by maximum conditional likelihood (forward-backward over segments)."""
    weights: Weights = {k: {} for k in KINDS}
    prepared = []
    for text, entities in examples:
        spans, found = segments(text)
        starts, ends = {a: i for i, (a, _) in enumerate(spans)}, {b: i + 1 for i, (_, b) in enumerate(spans)}
        gold = {(starts.get(a), ends.get(b), kind) for kind, a, b in entities}
        prepared.append((len(spans), found, gold))
    for _ in range(epochs):
        for n, found, gold in prepared:
            scored = _scores(found, weights)
            into, out = defaultdict(list), defaultdict(list)
            for s in scored:
                into[s[1]].append(s)
                out[s[0]].append(s)
            forward, backward = [0.0] * (n + 1), [0.0] * (n + 1)
            for j in range(1, n + 1):
                forward[j] = forward[j - 1]
                for i, _, _, score, _ in into[j]:
                    forward[j] = _log_add(forward[j], forward[i] + score)
            for i in range(n - 1, -1, -1):
                backward[i] = backward[i + 1]
                for _, j, _, score, _ in out[i]:
                    backward[i] = _log_add(backward[i], backward[j] + score)
            for i, j, kind, score, features in scored:
                p = math.exp(min(0.0, forward[i] + score + backward[j] - forward[n]))
                step = rate * (((i, j, kind) in gold) - p)
                if abs(step) > 1e-4:
                    own = weights[kind]
                    for f in features:
                        own[f] = own.get(f, 0.0) * (1 - decay) + step
    return weights


def _rewritten(kind: str, entity: str) -> list[str]:
    """Other ways to write an entity, which the fixed patterns miss."""
    if kind == "email":
        name, _, host = entity.partition("@")
        return [f"{name} at {host.replace('.', ' dot ')}", f"{name}(at){host}", f"{name} [at] {host}"]
    digits = re.sub("[^0-9]", "", entity)
    if kind == "phone" and len(digits) >= 10:
        area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
        return [f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}"]
    if kind == "card":
        return [".".join(digits[i:i + 4] for i in range(0, len(digits), 4))]
    return []


# Numbers that aren't personal: a date, an amount, a time and an order number.
_OTHER_NUMBERS = ("2024-01-31", "1,250,000", "2024-01-31 12:30:45", "83920193")


def examples_from(texts: list[str]) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Labelled regions: pattern matches as they stand, rewritten, or replaced by other numbers."""
    out = []
    for text in texts:
        found = [(k, a, b) for k in KINDS for a, b in pattern_matches(k, text)]
        for start, end in regions(text):
            inside = [(k, a - start, b - start) for k, a, b in found if start <= a and b <= end]
            region = text[start:end]
            out.append((region, inside))
            if len(inside) == 1:
                kind, a, b = inside[0]
                out += [_placed(region, kind, a, b, new)
                        for new in _rewritten(kind, region[a:b])]
                out += [(_placed(region, kind, a, b, number)[0], [])
                        for number in _OTHER_NUMBERS]
    return out


def _placed(region: str, kind: str, a: int, b: int, new: str):
    """The region with its entity written as ``new``, and where that stands."""
    head = region[:a] + ("" if not a or region[a - 1].isspace() else " ")
    return head + new + region[b:], [(kind, len(head), len(head) + len(new))]


EXAMPLES = 75            # documents that each kind is learnt from
AROUND = 200             # characters kept around a match


def _first_matches(text: Column) -> Column:
    """The first match of each kind in a text, with what stands around it."""
    @F.arrow_udf("array<struct<kind:string,around:string>>")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in (t.as_py() for t in texts):
            first = ((k, next(pattern_matches(k, text), None)) for k in KINDS)
            out.append([{"kind": k, "around": text[max(0, m[0] - AROUND):m[1] + AROUND]}
                        for k, m in first if m and m[1] - m[0] <= AROUND])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("around", pa.string())])))

    return find(text)


def fit_field(docs: DataFrame, text: str = "text", examples: int = EXAMPLES) -> Weights:
    """Train on pattern matches from at most ``examples`` documents for each kind.

    All documents are searched.  A hash of the match and what surrounds it decides which
    are taken, so the weights don't depend on the order of rows or files.  A corpus
    without any match gives empty weights, with which the field adds no spans.
    """
    found = docs.select(F.inline(_first_matches(whole_text(text)))).distinct() \
        .withColumn("order", F.xxhash64("around"))
    rows = top_k(found, ["kind"], [F.col("order"), F.col("around")], examples, ["around"]).collect()
    rows.sort(key=lambda r: (r.order, r.around, r.kind))
    return train(examples_from([r.around for r in rows]))


def find_spans(text: str, weights: Weights) -> list[tuple[str, int, int, bool]]:
    """All spans of a text, by kind and then start."""
    found = [(k, a, b, True) for k in KINDS for a, b in pattern_matches(k, text)]
    starts, ends = [], []    # of stretches that pattern matches cover
    for a, b in sorted((a, b) for _, a, b, _ in found):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    if any(weights.values()):
        for start, end in regions(text):
            for kind, a, b in best_segments(text[start:end], weights):
                a, b = a + start, b + start
                near = bisect_right(ends, a)     # the first that ends behind the start
                if near == len(starts) or starts[near] >= b:
                    found.append((kind, a, b, False))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def personal_spans(text: Column, weights: Weights) -> Column:
    """Array of personal-data spans of each whole text; null and empty texts have none."""
    @F.arrow_udf(SPAN_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "pattern")
        return pa.array([[dict(zip(names, s)) for s in find_spans(t.as_py() or "", weights)]
                         for t in texts],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                            ("end", pa.int32()), ("pattern", pa.bool_())])))

    return find(text)
