"""Periodic runs of words, found on a grammar of each text.

Re-Pair replaces pairs of neighbouring symbols that repeat within a document by
new symbols, the most frequent pairs first, until no pair repeats; what is left
is paired up in order.  Each symbol so stands for two shorter ones, and a passage
that a document repeats is one symbol wherever it stands.  A run lies around the
boundary between the halves of some symbol, so it is enough to look for runs
there, once for each symbol.  They are then carried over to every place of the
symbol, and pieces of the same run are merged.

All documents of a batch go through these steps together in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramwatch.llm.texts import hash_words, mix, running_hash, span_hashes, whole_text

EXPONENT = 4             # a run repeats its period at least this often
LEAST_WORDS = 6          # and has at least this many words
GROUP_WORDS = 1 << 17    # words of short documents that are handled at once
TEST_BLOCK = 1 << 20     # possible periods that are tested at once

RUNS = ("id long, n_words long, runs array<struct<start:long,length:long,period:long>>, "
        "collapsed string")


def _ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` its index, repeated, and the numbers from 0 below it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


class Grammar:
    """Symbols of the documents' grammars: where each first stands, and all its places."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray) -> None:
        self.starts, self.middles, self.ends = [], [], []
        self.symbols, self.places = [], []
        self.size = 0
        doc = np.repeat(np.arange(len(lengths)), lengths)
        own = np.unique(mix(words + doc.astype(np.uint64)), return_inverse=True)[1]
        rest = self._repeated_pairs(own.astype(np.int64), np.arange(len(words)), doc, int(own.max(initial=0)) + 1)
        self._pair_up(*rest, len(words))

    def _add(self, symbol: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> None:
        """New symbols, numbered from 0, at all their places; the first place stands for the rest."""
        first = np.unique(symbol, return_index=True)[1]
        self.starts.append(start[first])
        self.middles.append(middle[first])
        self.ends.append(end[first])
        self.symbols.append(symbol + self.size)
        self.places.append(start)
        self.size += len(first)

    def _repeated_pairs(self, symbol: np.ndarray, at: np.ndarray, doc: np.ndarray,
                        fresh: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace repeating pairs in rounds; the places and documents of the symbols left."""
        last = len(at)
        end = np.append(at[1:], last)
        settled = []
        while True:
            inside = np.flatnonzero(doc[1:] == doc[:-1])
            pairs, which, counts = np.unique(symbol[inside] * fresh + symbol[inside + 1],
                                             return_inverse=True, return_counts=True)
            again = counts[which] > 1
            alive = np.zeros(int(doc.max(initial=-1)) + 1, bool)
            alive[doc[inside[again]]] = True
            stays = alive[doc]
            settled.append((at[~stays], doc[~stays]))
            if not again.any():
                break
            # Frequent pairs go first, by powers of two; among equals a hash decides.
            order = (np.log2(counts).astype(np.uint64) << np.uint64(56)) | (mix(pairs.view(np.uint64)) >> np.uint64(9))
            rank = np.zeros(len(at) + 1, np.uint64)
            rank[inside[again]] = order[which[again]] + np.uint64(1)
            pair = np.full(len(at), -1)
            pair[inside] = which
            taken = self._free_of_overlap(rank)
            kinds, kind = np.unique(pair[taken], return_inverse=True)
            self._add(kind, at[taken], at[taken + 1], end[taken + 1])
            symbol[taken] = fresh + kind
            end[taken] = end[taken + 1]
            fresh += len(kinds)
            stays[taken + 1] = False
            symbol, at, end, doc = symbol[stays], at[stays], end[stays], doc[stays]
        places, docs = (np.concatenate(x) for x in zip(*settled))
        order = np.argsort(places, kind="stable")
        return places[order], docs[order]

    @staticmethod
    def _free_of_overlap(rank: np.ndarray) -> np.ndarray:
        """Places of pairs that no neighbouring pair of higher rank overlaps.

        Of equal neighbours, as in "no no no no", every second one is taken.
        """
        first = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
        size = np.diff(first, append=len(rank))
        own = rank[first]
        before, after = np.append(np.uint64(0), own[:-1]) > own, np.append(own[1:], np.uint64(0)) > own
        count = np.where(own > 0, np.maximum(0, size - before - after + 1) // 2, 0)
        owner, step = _ranges(count)
        return (first + before)[owner] + 2 * step

    def _pair_up(self, at: np.ndarray, doc: np.ndarray, last: int) -> None:
        """Pair the symbols left in order until each document is one symbol."""
        end = np.append(at[1:], last)
        while len(at):
            first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
            count = np.diff(first, append=len(at))
            owner, place = _ranges(count)
            left = np.flatnonzero((place % 2 == 0) & (place + 1 < count[owner]))
            if not len(left):
                return
            self._add(np.arange(len(left)), at[left], at[left + 1], end[left + 1])
            end[left] = end[left + 1]
            stays = np.ones(len(at), bool)
            stays[left + 1] = False
            at, end, doc = at[stays], end[stays], doc[stays]


def _matching(running: np.ndarray, at: np.ndarray, period: np.ndarray, room: np.ndarray,
              step: int) -> np.ndarray:
    """How many words from ``at`` on (or before it) equal those a period later, at most ``room``."""
    low, high = np.zeros_like(room), room.copy()
    while (open_ := low < high).any():
        half = (low + high + 1) // 2
        a = at if step > 0 else at - half
        same = (span_hashes(running, a, a + half)
                == span_hashes(running, a + period, a + period + half))
        low, high = np.where(same & open_, half, low), np.where(same | ~open_, high, half - 1)
    return low


def _extended(running: np.ndarray, at: np.ndarray, period: np.ndarray, start: np.ndarray,
              end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the stretch around ``at`` that keeps the period, from start to end."""
    return (at - _matching(running, at, period, at - start, -1),
            at + period + _matching(running, at, period, end - at - period, 1))


def _boundary_runs(words: np.ndarray, running: np.ndarray, start: np.ndarray, middle: np.ndarray,
                   end: np.ndarray) -> np.ndarray:
    """Columns symbol, start, end and period of the runs around the middles of symbols."""
    out = [np.empty((4, 0), np.int64)]
    longest = (end - start) // EXPONENT
    # Two periods lie on one side of the middle: after it, or before it.
    for side, room in ((0, end - middle), (1, middle - start)):
        counts = np.where(end - start >= LEAST_WORDS, np.minimum(longest, room // 2), 0)
        total = np.cumsum(counts)
        blocks = np.searchsorted(total, np.arange(TEST_BLOCK, int(total[-1]) + TEST_BLOCK, TEST_BLOCK))
        for a, b in zip(np.append(0, blocks), np.append(blocks, len(counts))):
            owner, period = _ranges(counts[a:b])
            owner, period = owner + a, period + 1
            first = middle[owner] - side * 2 * period
            # Most fail at the first or last word of the period, before any hashing.
            for last in (0, 1):
                at = first + last * (period - 1)
                same = words[at] == words[at + period]
                owner, period, first = owner[same], period[same], first[same]
            same = (span_hashes(running, first, first + period)
                    == span_hashes(running, first + period, first + 2 * period))
            owner, period, first = owner[same], period[same], first[same]
            if not len(owner):
                continue
            # Multiples of a symbol's smallest period give the same run where they lie in it.
            least = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            of = np.cumsum(np.append(0, owner[1:] != owner[:-1]))
            left, right = _extended(running, first[least], period[least], start[owner[least]], end[owner[least]])
            other = ((period % period[least][of] != 0) | (first < left[of])
                     | (first + 2 * period > right[of]))
            out += [np.stack([owner[least], left, right, period[least]]),
                    np.stack([owner[other], *_extended(running, first[other], period[other],
                                                       start[owner[other]], end[owner[other]]), period[other]])]
    found = np.concatenate(out, axis=1)
    symbol, left, right, period = found
    crosses = (left < middle[symbol]) & (right > middle[symbol])
    found = found[:, crosses & (right - left >= np.maximum(LEAST_WORDS, EXPONENT * period))]
    # A stretch with period 2 has period 4 too: keep the smallest.
    found = found[:, np.lexsort(found[[3, 2, 1, 0]])]
    return found[:, np.append(True, (found[:3, 1:] != found[:3, :-1]).any(axis=0))[:found.shape[1]]]


def _merged(left: np.ndarray, right: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs without the pieces that overlap in a period or more, by start and then period."""
    order = np.lexsort((left, period))
    left, right, period = left[order], right[order], period[order]
    if len(left):
        apart = np.cumsum(np.append(0, period[1:] != period[:-1])) * (int(right.max()) + 1)
        reach = np.maximum.accumulate(right + apart) - apart
        first = np.flatnonzero(np.append(True, (period[1:] != period[:-1]) | (left[1:] > reach[:-1] - period[1:])))
        left, right, period = left[first], np.maximum.reduceat(right, first), period[first]
    order = np.lexsort((period, left))
    return left[order], right[order], period[order]


def word_runs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run in documents that lie one after the other.

    ``words`` holds a 64-bit hash for each word and ``lengths`` the number of words
    of each document.  Runs are ordered by start and then period.
    """
    grammar = Grammar(words, lengths)
    if not grammar.size:
        return (np.empty(0, np.int64),) * 3
    starts, middles, ends, symbols, places = map(np.concatenate, (
        grammar.starts, grammar.middles, grammar.ends, grammar.symbols, grammar.places))
    symbol, left, right, period = _boundary_runs(words, running_hash(words), starts, middles, ends)
    by_symbol = places[np.argsort(symbols, kind="stable")]
    counts = np.bincount(symbols, minlength=grammar.size)
    run, step = _ranges(counts[symbol])
    moved = by_symbol[(np.cumsum(counts) - counts)[symbol[run]] + step] - starts[symbol[run]]
    return _merged(left[run] + moved, right[run] + moved, period[run])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[list[bytes]]]]:
    """Documents in groups of bounded size; a longer document is a group of its own."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for record, text in zip(batch["id"], batch["text"]):
            words = text.as_py().encode().split()
            if ids and size + len(words) > GROUP_WORDS:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(record.as_py())
            texts.append(words)
            size += len(words)
    if ids:
        yield ids, texts


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _groups(batches):
        lengths = np.array([len(t) for t in texts])
        begins = np.cumsum(lengths) - lengths
        left, right, period = word_runs(hash_words([w for t in texts for w in t]), lengths)
        cover = np.zeros(lengths.sum() + 1, np.int64)
        np.add.at(cover, left + period, 1)
        np.add.at(cover, right, -1)
        stays = np.cumsum(cover[:-1]) == 0
        doc = np.searchsorted(begins, left, side="right") - 1
        # Empty documents start where the next one does; the last of those has the words.
        offsets = np.searchsorted(doc, np.arange(len(ids) + 1)).astype(np.int32)
        runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
            [left - begins[doc], right - left, period], ["start", "length", "period"]))
        kept = [b" ".join(compress(t, stays[a:a + len(t)].tolist()) if n else t).decode()
                for t, a, n in zip(texts, begins.tolist(), np.diff(offsets).tolist())]
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(lengths), runs, pa.array(kept, pa.string())],
                              names=["id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Words lie between ASCII white space.  A run is a stretch of at least
    ``LEAST_WORDS`` words that repeats its first ``period`` words ``EXPONENT`` times
    or more and can't be extended; ``period`` is the smallest possible.  Returns one
    row for each input row: the id, ``n_words``, ``runs`` (start as a word number
    from 0, length and period in words; by start, then period) and ``collapsed``,
    the remaining words joined by one space.  Null texts have no words.  Repeated
    rows give repeated results.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), whole_text(text).alias("text"))
    return rows.mapInArrow(_collapse, RUNS).withColumnRenamed("id", id_column)
