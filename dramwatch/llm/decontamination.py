"""Benchmark decontamination by template canonicalisation.

Texts and benchmark items are rewritten as templates: numbers, names and units
become typed placeholders, other words are lower-cased without punctuation.
Windows of template words are matched through a hash table.  An item counts as
leaked into a document when enough of its windows occur there, at one alignment,
with consistent slots: each value of the item must stand for one value in the
document.  Where a few words were put in or left out, the item is followed on to
the neighbouring alignment.  So a question that returns with other numbers or
names is caught, and an ordinary sentence of the same form is not.

Items are also looked for as written.  A whole copy is always a leak, and items
that are mostly placeholders, such as a row of numbers, leak by windows with the
same values.  Only items of one or two words need their template to match, as so
few words stand in many texts by chance.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dramwatch.llm.texts import mix, whole_text, window_hashes

WINDOW = 5
LEAST_SHARE = 0.5        # of an item's windows that must be found in a document
FEW = 6                  # windows that must be found at least, or nearly all if an item has fewer
NEAR = 5                 # words put in or left out at one place of an item
BLOCK_CHARS = 8 << 20    # benchmark text that one pass over the documents looks for
VOCABULARY = 500_000     # distinct words whose template form a worker remembers

# Units of measure that follow a number.
UNITS = frozenset("""mm cm m km in ft mi mg g kg lb oz ml l s sec min h hr ms hz khz mhz ghz w kw v a j kj
    kb mb gb tb % $ € £ usd eur degrees percent meters metres miles hours minutes seconds days weeks
    months years dollars euros cents kilograms grams pounds liters litres""".split())

NUMBER, NAME, UNIT = (np.uint64(i) for i in (1, 2, 3))
PLAIN, IS_NUMBER, IS_NAME, IS_UNIT, ENDS = 0, 1, 2, 4, 8
WIDE_MARKS = "、。〈〉《》「」『』【】！（），．：；？｡｢｣､"
STRIPPED = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~¿¡«»“”‘’…" + WIDE_MARKS
ENDING = ".!?:。！？：．｡"
LEAST_WORDS = 3          # of an item that is looked for as written

# Characters of scripts without spaces between words (Thai to Tibetan, Burmese,
# Khmer, Japanese and Chinese), each with the marks after it, or marks alone.
_SPACELESS = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\u2fdf\u3005-\u3007\u3040-\u30ff"
                        "\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f"
                        f"\U00020000-\U0003ffff][{WIDE_MARKS}]*")
_WIDE_MARKS = re.compile(f"[{WIDE_MARKS}]+")


def split_words(text: str) -> list[str]:
    """Words between white space; scripts without spaces are split by character."""
    if not text.isascii():
        text = _WIDE_MARKS.sub(r"\g<0> ", _SPACELESS.sub(r" \g<0> ", text))
    return text.split()


class Templates(dict):
    """Template form of words: a number for each distinct word, and arrays by that number."""

    def __init__(self) -> None:
        super().__init__()
        self.hashes = np.zeros(1024, np.uint64)
        self.flags = np.zeros(1024, np.uint8)

    def __missing__(self, word: str) -> int:
        at = len(self)
        if at == len(self.hashes):
            self.hashes = np.concatenate([self.hashes, np.zeros_like(self.hashes)])
            self.flags = np.concatenate([self.flags, np.zeros_like(self.flags)])
        core = word.strip(STRIPPED) or word
        lower = core.lower()
        flags = ENDS if word[-1] in ENDING else PLAIN
        if core[0].isdigit():
            flags |= IS_NUMBER
        elif lower in UNITS:
            flags |= IS_UNIT
        if core[0].isupper() and not core.isupper():
            flags |= IS_NAME
        self.hashes[at] = xxh64_intdigest(lower)
        self.flags[at] = flags
        self[word] = at
        return at

    def canonical(self, text: str) -> tuple[np.ndarray, np.ndarray, Callable[[], np.ndarray],
                                            np.ndarray]:
        """Template tokens, whether each is a slot, a call for the hashes of what they stand for,
        and the hashes of all words as written.

        Neighbouring words of one slot type in one sentence make one slot, so
        "New York" can stand where "Paris" stood.
        """
        if len(self) > VOCABULARY:
            self.clear()
        words = split_words(text)
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self._tokens(at)

    def _tokens(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, Callable[[], np.ndarray],
                                               np.ndarray]:
        values, flags = self.hashes[at], self.flags[at]
        opens = np.ones(len(at), bool)
        opens[1:] = flags[:-1] & ENDS != 0
        number = flags & IS_NUMBER != 0
        unit = flags & IS_UNIT != 0
        unit[:1] = False
        unit[1:] &= number[:-1]
        name = (flags & IS_NAME != 0) & ~opens & ~number & ~unit
        tokens = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, values)))
        slot = number | unit | name
        first = np.ones(len(at), bool)
        first[1:] = ~(slot[1:] & (tokens[1:] == tokens[:-1])) | opens[1:]
        return (tokens[first], slot[first],
                lambda: np.add.reduceat(mix(values), np.flatnonzero(first)), values)


def least_windows(windows: int) -> int:
    """How many of an item's windows make a leak: half of them, but nearly all if there are few."""
    return max(math.ceil(LEAST_SHARE * windows), min(windows - windows // 4, FEW))


class Form:
    """The tokens of one item, to be laid against those of a document."""

    def __init__(self, tokens: np.ndarray, slots: np.ndarray, values: np.ndarray) -> None:
        self.tokens, self.slots, self.values = tokens, slots, values
        self.size = min(WINDOW, len(tokens))
        self.windows = len(tokens) - self.size + 1
        self.least = least_windows(self.windows)

    def match(self, shifts: set[int], tokens: np.ndarray,
              values: np.ndarray) -> tuple[float, bool] | None:
        """Share of the windows found from one of the alignments on, and whether slots differ.

        None if they are too few for a leak.
        """
        runs, stands = [], {}
        for shift in shifts:
            own = self._runs(shift, tokens)
            slots = self._slots(shift, own, values)
            if slots is not None:
                stands[shift] = slots
                runs += [(a, b, shift) for a, b in own]
        # By alignment, the best way through the item so far that ends there.
        ways: dict[int, tuple[int, int, dict[int, int]]] = {}
        best, best_stands = 0, {}
        for a, b, shift in sorted(runs):
            count, slots = b - a, stands[shift]
            for near in range(shift - NEAR, shift + NEAR + 1):
                if near not in ways:
                    continue
                end, before, known = ways[near]
                joined = before + b - max(a, end)
                if b > end and joined > count and all(
                        known.get(k, v) == v for k, v in stands[shift].items()):
                    count, slots = joined, known | stands[shift]
            if shift not in ways or count >= ways[shift][1]:
                ways[shift] = b, count, slots
            if count > best:
                best, best_stands = count, slots
        if best < self.least:
            return None
        return best / self.windows, any(k != v for k, v in best_stands.items())

    def _runs(self, shift: int, tokens: np.ndarray) -> list[tuple[int, int]]:
        """First and end place of each row of windows that the document has at this alignment."""
        low, high = max(0, -shift), min(len(self.tokens), len(tokens) - shift)
        same = np.zeros(high - low + 2, np.int8)
        same[1:-1] = self.tokens[low:high] == tokens[low + shift:high + shift]
        edges = (np.flatnonzero(same[1:] != same[:-1]) + low).tolist()
        return [(a, b - self.size + 1) for a, b in zip(edges[::2], edges[1::2]) if b - a >= self.size]

    def _slots(self, shift: int, runs: list[tuple[int, int]],
               values: np.ndarray) -> dict[int, int] | None:
        """What each value of the item stands for in the document, None if that isn't one value."""
        stands: dict[int, int] = {}
        for a, b in runs:
            at = np.flatnonzero(self.slots[a:b + self.size - 1]) + a
            for mine, theirs in zip(self.values[at].tolist(), values[at + shift].tolist()):
                if stands.setdefault(mine, theirs) != theirs:
                    return None
        return stands


class Windows:
    """Places of the items' windows by hash."""

    def __init__(self) -> None:
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = {}
        self.known: dict[int, np.ndarray] = {}

    def add(self, n: int, tokens: np.ndarray, size: int, places: list[int]) -> None:
        if not places:
            return
        hashes = window_hashes(tokens, size)
        if size not in self.places:
            self.places[size] = defaultdict(list)
            self.known[size] = np.zeros(1 << 20, bool)
        for place in places:
            self.places[size][int(hashes[place])].append((n, place))
            self.known[size][hashes[place] >> np.uint64(44)] = True

    def alignments(self, tokens: np.ndarray) -> dict[int, set[int]]:
        """By item, how far its tokens are shifted where the document has one of its windows."""
        found: dict[int, set[int]] = defaultdict(set)
        for size, places in self.places.items():
            hashes = window_hashes(tokens, size)
            for at in np.flatnonzero(self.known[size][hashes >> np.uint64(44)]).tolist():
                for n, place in places.get(int(hashes[at]), ()):
                    found[n].add(at - place)
        return found


class Items:
    """The benchmark items as templates and as written, and their windows by hash."""

    def __init__(self, rows: list[tuple[int, str]]) -> None:
        templates = Templates()
        self.ids: list[int] = []
        self.forms: list[Form] = []
        self.written: list[Form] = []
        self.windows, self.written_windows = Windows(), Windows()
        for i, text in rows:
            tokens, slots, values, words = templates.canonical(text)
            if not len(tokens):
                continue
            n = len(self.ids)
            form = Form(tokens, slots, values())
            telling = np.flatnonzero(_telling(slots, form.size)).tolist()
            self.windows.add(n, tokens, form.size, telling)
            written = Form(words, np.zeros(len(words), bool), words)
            if 2 * len(telling) >= form.windows:
                # Its template finds the parts, so only a whole copy is left to find.
                written.least = written.windows
            if len(words) >= LEAST_WORDS:
                self.written_windows.add(n, words, written.size, [0] if written.least == written.windows
                                         else list(range(written.windows)))
            self.ids.append(i)
            self.forms.append(form)
            self.written.append(written)

    def leaks(self, templates: Templates, text: str) -> list[tuple[int, float, bool]]:
        """(item id, share of its windows found, whether slots differ) of each leaked item."""
        tokens, _, stand_for, words = templates.canonical(text)
        best: dict[int, tuple[float, bool]] = {}
        for n, shifts in self.written_windows.alignments(words).items():
            if match := self.written[n].match(shifts, words, words):
                best[n] = match
        if found := self.windows.alignments(tokens):
            values = stand_for()
            for n, shifts in found.items():
                match = self.forms[n].match(shifts, tokens, values)
                if match and (n not in best or match[0] > best[n][0]):
                    best[n] = match
        return [(self.ids[n], *x) for n, x in sorted(best.items())]


def _telling(slots: np.ndarray, size: int) -> np.ndarray:
    """Windows with enough words of their own; those of placeholders alone would match anything."""
    n = len(slots) - size + 1
    if n <= 0:
        return np.zeros(0, bool)
    filled = np.convolve(slots.astype(int), np.ones(size, int), "valid")
    return filled * 2 <= size


_workers: dict[int, tuple[Items, Templates]] = {}


def _leak_column(spark, rows: list[tuple[int, str]], text: Column) -> Column:
    shared = spark.sparkContext.broadcast((hash(tuple(rows)), rows))

    @F.arrow_udf("array<struct<item_id:bigint,share:double,reparameterised:boolean>>")
    def leaks(texts: pa.Array) -> pa.Array:
        key, own = shared.value
        if key not in _workers:
            _workers.clear()
            _workers[key] = Items(own), Templates()
        items, templates = _workers[key]
        names = ("item_id", "share", "reparameterised")
        return pa.array([[dict(zip(names, x)) for x in items.leaks(templates, t.as_py() or "")]
                         for t in texts],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64()),
                                            ("reparameterised", pa.bool_())])))

    return leaks(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
               text: str = "text", item_id: str = "item_id", item_text: str = "text",
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Pairs of document and benchmark item that leaked into it.

    Returns the document's id, ``item_id``, ``share`` (of the item's windows)
    and ``reparameterised``.  The benchmark is measured first and looked for in
    blocks of at most about ``block_chars`` characters, each in its own pass, so
    what is broadcast stays bounded however large the benchmark is.  Null and
    empty texts and items match nothing.
    """
    spark = docs.sparkSession
    items = (benchmark.select(F.col(item_id).cast("long").alias("item"),
                              whole_text(item_text).alias("body"))
             .where("item is not null and body != ''"))
    size = items.agg(F.coalesce(F.sum(F.length("body")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_chars))
    out = None
    for block in range(blocks):
        own = items if blocks == 1 else items.where(
            F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block)
        rows = sorted((r.item, r.body) for r in own.distinct().toLocalIterator())
        # As a named column Spark would compute it twice, to skip documents without leaks.
        found = docs.select(id_column, F.inline(_leak_column(spark, rows, whole_text(text))))
        out = found if out is None else out.unionByName(found)
    return out
