"""Token counts of whole texts under a sentencepiece vocabulary.

No vocabulary entry has a space inside or after a word, so a text's count is
the sum over its pre-tokens: each run of spaces with the word that follows.
Counts come from two tiers inside the task that reads the text.  The first is a
broadcast hash table with the lengths of frequent pre-tokens, the vocabulary's
own words; the second is a cache in each worker, filled by the library itself.
Pre-tokens are never shuffled.
"""

from __future__ import annotations

import re
from itertools import islice

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dramwatch.llm.texts import whole_text

SPACE = "▁"
CACHE_ENTRIES = 500_000
CACHED_LENGTH = 40       # longer pre-tokens rarely return and would fill the memory
pre_tokens = re.compile(f"{SPACE}+[^{SPACE}]*").findall


def frequent_lengths(model: bytes) -> dict[str, int]:
    """Token counts of the pre-tokens that are words of the vocabulary."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("a vocabulary entry crosses a word boundary; "
                         "its texts can't be counted word by word")
    words = [p for p in pieces if p.startswith(SPACE) and len(p) > 1]
    return dict(zip(words, map(len, library.encode([w[1:] for w in words], num_threads=1))))


class Counter(dict):
    """Token counts by pre-token beyond the frequent ones, in one worker."""

    def __init__(self, model: bytes, frequent: dict[str, int]) -> None:
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.frequent = frequent
        self.long: dict[str, int] = {}    # long pre-tokens of the text at hand
        self.update(frequent)

    def count(self, text: str) -> int:
        """Tokens of ``text`` as the library's encode gives them."""
        if not text:
            return 0
        found = pre_tokens(SPACE + text.replace(" ", SPACE))
        missing = [w for w in set(found) if w not in self]
        if missing:
            if len(self) > CACHE_ENTRIES:
                self.clear()
                self.update(self.frequent)
                missing = [w for w in set(found) if w not in self]
            # The library puts one space before what it encodes, so drop one here.
            # The empty rest is a single space: one token.
            todo = iter(missing)
            while part := list(islice(todo, 4096)):
                ids = self.library.encode([w[1:] for w in part], num_threads=1)
                for w, x in zip(part, ids):
                    (self if len(w) <= CACHED_LENGTH else self.long)[w] = len(x) or 1
        total = sum(map(self.__getitem__, found))
        self.long.clear()
        return total

    def __missing__(self, word: str) -> int:
        return self.long[word]


_counters: dict[int, Counter] = {}


def count_tokens(spark, text: Column, model_file: str) -> Column:
    """Number of tokens of ``text``, without begin, end or added tokens; null counts 0."""
    with open(model_file, "rb") as f:
        model = f.read()
    shared = spark.sparkContext.broadcast((hash(model), model, frequent_lengths(model)))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        key, data, frequent = shared.value
        if key not in _counters:
            _counters.clear()
            _counters[key] = Counter(data, frequent)
        counter = _counters[key]
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)


def document_lengths(docs: DataFrame, model_file: str, limit: int = 4096,
                     text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens)."""
    whole = whole_text(text)
    return (docs.withColumn("n_bytes", F.octet_length(whole).cast("long"))
            .withColumn("n_tokens", count_tokens(docs.sparkSession, whole, model_file))
            .withColumn("over_limit", F.col("n_tokens") > limit))
