"""URL rules, conversation repair and periodic runs against brute force, on made-up rows with odd ones."""

import collections
import heapq
import random
import re

import numpy as np
import pytest

from dramwatch.llm import conversation_repair, periodic_runs, queries, url_filters
from dramwatch.llm.texts import hash_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# -- URL rules --------------------------------------------------------------------

# Made-up addresses: null, without a scheme, without a path, upper case, odd hosts.
URLS = [None, "", "example.org/es/", "http://example.org", "HTTPS://News.Example.ORG/es/1?x=/en/1",
        "http://example.org/en/12", "http://notexample.org/en/1", "http://org/#a", "http://a.com?/fr/",
        "http://a.com/fr/x", "http://com/de/", "ftp://a.net/de/", "http://.org/", "http://a.org./x",
        "http://x\ny.org/\nz", "http://example.org:80/es/"] + [f"http://h{i}.com/{'fr' if i % 3 else 'de'}/{i}" for i in range(300)]


def judged(url, rules, otherwise="allow"):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [(len(h + p), len(h), v, h + p) for h, p, v in rules
           if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fit)[:1:-1] if fit else (None, otherwise))


@pytest.mark.parametrize("part", [500_000, 7])
def test_url_verdicts_equal_rule_by_rule(spark, part):
    rules = queries.URL_RULES + [("h5.com", "", "block"), ("h7.com", "/fr", "allow"), ("h7.com", "/fr", "block"),
                                 ("H8.com", "/", "block"), ("bad/host", "/", "block"), ("h9.com", "no", "block")]
    rules += [(f"h{i}.com", f"/fr/{i}", "block") for i in range(20, 60)]
    table = spark.createDataFrame(rules + rules[:1] + [(None, None, "allow"), ("a.net", "/", None)],
                                  "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(URLS)], "page_id int, url string, rule string")
    known = [(h.lower(), p, v) for h, p, v in rules if "/" not in h and p != "no"] + [("", "", "allow")]
    got = {r.page_id: r for r in url_filters.judge_urls(pages, table, part_rules=part).collect()}
    for i, url in enumerate(URLS):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == judged(url, known), url


def test_urls_without_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id int, url string")
    rules = spark.createDataFrame([("a.com", "/", "block")], "host string, path string, verdict string")
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0
    assert url_filters.judge_urls(pages, rules.limit(0), otherwise="block").first().verdict == "block"


def test_cascade_is_exact_for_all_known_keys():
    listed, others = {f"in{i}" for i in range(500)}, {f"out{i}" for i in range(20_000)}
    first = url_filters.Filter(0, len(listed), 0.1)
    first.add(url_filters.key_hashes(list(listed)))
    mistaken = {k for k, x in zip(sorted(others), first.has(url_filters.key_hashes(sorted(others)))) if x}
    cascade = url_filters.build_cascade(listed, mistaken, first)
    assert len(mistaken) > 500 and len(cascade) > 2
    assert url_filters.is_listed(cascade, url_filters.key_hashes(list(listed))).all()
    assert not url_filters.is_listed(cascade, url_filters.key_hashes(list(others))).any()


# -- conversations ----------------------------------------------------------------

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLE = {"u": "user", "a": "assistant"}


def shortest_repair(rows):
    """Cheapest edits of (role, text, fault) rows by a search over single steps."""
    work, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, role, out = heapq.heappop(work)
        if at == len(rows) and role in ("", "a"):
            return cost, edits, list(out)
        if (at, role) in done:
            continue
        done.add((at, role))
        steps = [(3, "I", at, q, (ROLE[q], "")) for q in NEXT[role] if q in ROLE]
        if at < len(rows):
            own, text, fault = rows[at]
            steps.append((4, "D", at + 1, role, None))
            if fault not in "bd":
                more = 3 * (fault == "t")
                steps += [(3 + more, "R", at + 1, q, (ROLE[q], text)) for q in NEXT[role] if q in ROLE]
                if own[:1] and own[0] in NEXT[role]:
                    steps.append((more, "K", at + 1, own[0], (own, text)))
        for more, edit, then, q, turn in steps:
            heapq.heappush(work, (cost + more, edits + edit, then, q, out + (turn,) if turn else out))


def full_table(turns):
    """CYK over every span and every place to split it."""
    n = len(turns) // 2
    cells = {(i, i + 1): conversation_repair.turn_cells(turns[2 * i:2 * i + 2]) for i in range(n)}
    for size in range(2, n + 1):
        for i in range(n - size + 1):
            cells[i, i + size] = {}
            for k in range(i + 1, i + size):
                for key, new in conversation_repair.combine(cells[i, k], cells[k, i + size]).items():
                    cells[i, i + size][key] = min(new, cells[i, i + size].get(key, new))
    return cells[0, n]


def test_one_split_gives_the_cells_of_the_full_table():
    rng = random.Random(3)
    for _ in range(60):
        turns = "".join(rng.choice("suua-") + rng.choice("...tbd") for _ in range(rng.randrange(1, 9)))
        cells = full_table(turns)
        assert conversation_repair.cheapest_edits(turns) == min(
            cells[end] for end in (("", ""), ("", "a")) if end in cells)


def made_up_conversations():
    """Made-up turns with missing, repeated, blank, cut-off and misplaced ones, and null values."""
    rng = random.Random(5)
    for conv in range(60):
        turn = 0
        for i in range(rng.choice([0, 1, 2, 5, 9, 40])):
            turn += rng.choice([0, 1, 1, 1, 3])
            yield (conv, rng.choice([turn] * 9 + [None]), rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]),
                   rng.choice([f"said {i}.", "again?", "cut off", " \n", "", None, "end! "]), "x")


def test_repairs_equal_a_search_over_edits(spark):
    rows = list(made_up_conversations()) + [(None, 1, "user", "no id.", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    report, repaired = conversation_repair.repair_conversations(table.repartition(5))
    report = {r.conv_id: r for r in report.collect()}
    lines = collections.defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r.line):
        lines[r.conv_id].append((r.role, r.text))
    own = collections.defaultdict(list)
    for conv, turn, role, text, _ in rows[:-1]:
        own[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    assert report.keys() == own.keys()
    for conv, turns in own.items():
        turns.sort()
        seen, judged_rows = set(), []
        for _, role, text in turns:
            words = WORD.findall(text)
            fault = "b" if not words else "d" if (role, text) in seen else "t" if words[-1][-1] not in ".!?" else "."
            seen.add((role, text))
            judged_rows.append((role, text, fault))
        cost, edits, out = shortest_repair(judged_rows)
        numbers = [n for (known, n), _, _ in turns if known]
        got = report[conv]
        assert (got.cost, got.audit, lines[conv]) == (cost, edits, out)
        assert (got.blank, got.duplicate, got.truncated) == tuple(sum(f == k for *_, f in judged_rows) for k in "bdt")
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
    assert all(r.count() == 0 for r in conversation_repair.repair_conversations(table.limit(0)))


# -- periodic runs ----------------------------------------------------------------

def brute_runs(words):
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words, kinds = [], rng.choice([1, 2, 3, 40])
    for _ in range(rng.randrange(12)):
        part = [f"w{rng.randrange(kinds)}" for _ in range(rng.randrange(1, 9))]
        words += part * rng.choice([1, 1, 3, 4, 7]) + part[:rng.randrange(len(part))]
    return words


def test_runs_of_many_documents_equal_brute_force(monkeypatch):
    rng = random.Random(11)
    monkeypatch.setattr(periodic_runs, "TEST_BLOCK", 50)
    for _ in range(40):
        docs = [made_up_words(rng) for _ in range(8)]
        lengths = np.array([len(d) for d in docs])
        runs = periodic_runs.word_runs(hash_words([w.encode() for d in docs for w in d]), lengths)
        begins = np.cumsum(lengths) - lengths
        expected = [(int(b) + a, int(b) + a + n, p) for d, b in zip(docs, begins) for a, n, p in brute_runs(d)]
        assert list(zip(*(r.tolist() for r in runs))) == expected


def test_collapsed_texts(spark):
    rng = random.Random(2)
    texts = [None, "", "  ", "a", "no " * 6, "no " * 5, "one two " * 4 + "one end", "Ω x\t" * 3000] + [
        " ".join(made_up_words(rng)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "b b b b b b b", "x")],
                                 "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert got[None].collapsed == "b" and got[6].collapsed == "one two end"
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = brute_runs(words) if len(words) < 2000 else [(0, 3000, 1)]
        gone = {w for a, n, p in runs for w in range(a + p, a + n)}
        assert (got[i].n_words, [tuple(r) for r in got[i].runs]) == (len(words), runs)
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
