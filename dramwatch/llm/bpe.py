"""Byte-level BPE encoding and decoding.

A pre-token that is not itself a vocabulary entry is merged with a queue of
candidate merges ordered by rank: one bucket of text positions per rank, and a
two-level bitmap that marks the non-empty buckets, so the next merge is found
by two find-first-set steps however long the pre-token is.  Entries whose pair
has changed since they were queued are skipped when they come up.
"""

from __future__ import annotations

import base64
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dramwatch.llm.texts import whole_text

# How these vocabularies split text into pre-tokens before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

BITS = [1 << i for i in range(1024)]   # enough for ranks below 262,144
CACHE_ENTRIES = 1_000_000


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Merge ranks from a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line.strip())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token.

    ``buckets`` has the positions of queued pairs by rank, ``blocks`` a bit for
    each non-empty bucket, in blocks of 256 ranks, and ``summary`` a bit for each
    non-empty block.  The queue is written out in place, since calls to it would
    take half the time.
    """
    rank_of = ranks.get
    whole = rank_of(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    after = list(range(1, n + 1))     # start of the token that follows, by token start
    before = list(range(-1, n))       # start of the token before, by token start
    queued = [-1] * (n + 1)           # rank of the pair that starts here
    buckets: dict[int, list[int]] = {}
    blocks: dict[int, int] = {}
    summary = 0
    for i in range(n - 1):
        rank = rank_of(piece[i:i + 2])
        if rank is not None:
            queued[i] = rank
            if rank in buckets:
                buckets[rank].append(i)
            else:
                buckets[rank] = [i]
                block = rank >> 8
                blocks[block] = blocks.get(block, 0) | BITS[rank & 255]
                summary |= BITS[block]
    while summary:
        block = (summary & -summary).bit_length() - 1
        bits = blocks[block]
        lowest = bits & -bits
        rank = block << 8 | lowest.bit_length() - 1
        bucket = buckets[rank]
        if len(bucket) > 1:
            i = heappop(bucket)
        else:
            i = bucket[0]
            del buckets[rank]
            blocks[block] = bits = bits ^ lowest
            if not bits:
                summary ^= BITS[block]
        if queued[i] != rank:
            continue
        gone = after[i]
        end = after[i] = after[gone]
        queued[gone] = queued[i] = -1
        before[end] = i
        left = before[i]
        for at, to in ((i, after[end]) if end < n else (-1, 0), (left, end)):
            if at < 0:
                continue
            rank = rank_of(piece[at:to])
            if rank is None:
                queued[at] = -1
                continue
            queued[at] = rank
            if rank in buckets:
                heappush(buckets[rank], at)
            else:
                buckets[rank] = [at]
                block = rank >> 8
                blocks[block] = blocks.get(block, 0) | BITS[rank & 255]
                summary |= BITS[block]
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class Encoder(dict):
    """Token ids by pre-token, filled as pre-tokens are met; bounded in size."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.older: dict[str, tuple[int, ...]] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.tokens = sorted(ranks, key=ranks.get)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if 2 * len(self) >= CACHE_ENTRIES:   # words not met again for long are forgotten
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece) or tuple(merge(piece.encode(), self.ranks))
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.__getitem__, self.split(text))), np.int32)


_encoders: dict[int, Encoder] = {}


def _encoder(shared) -> Encoder:
    """This worker's encoder for a broadcast rank table."""
    key = shared.value[0]
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(parse_ranks(shared.value[1]))
    return _encoders[key]


class ByteBPE:
    """A byte-level BPE vocabulary as column functions.

    The rank file (under a megabyte for 50,000 tokens) is read once and
    broadcast; its size does not depend on the corpus.
    """

    def __init__(self, spark, rank_file: str) -> None:
        with open(rank_file, "rb") as f:
            data = f.read()
        self._shared = spark.sparkContext.broadcast((hash(data), data))

    def encode(self, text: Column) -> Column:
        """array<int> of token ids; null text encodes as no tokens."""
        shared = self._shared

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoder = _encoder(shared)
            ids = [encoder.encode(t) if t else np.empty(0, np.int32)
                   for t in (x.as_py() for x in texts)]
            offsets = np.zeros(len(ids) + 1, np.int32)
            np.cumsum([len(x) for x in ids], out=offsets[1:])
            flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; null ids decode as no bytes."""
        shared = self._shared

        @F.arrow_udf("binary")
        def decode(lists: pa.Array) -> pa.Array:
            token = _encoder(shared).tokens.__getitem__
            return pa.array([b"".join(map(token, x.values.to_numpy(zero_copy_only=False).tolist()))
                             if x.is_valid else b"" for x in lists], pa.binary())

        return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: ByteBPE, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text, and ``decoded``, their bytes.

    Null texts count as empty.  Columns already named ids or decoded are replaced.
    """
    return (docs.withColumn("ids", vocabulary.encode(whole_text(text)))
            .withColumn("decoded", vocabulary.decode(F.col("ids"))))


def token_digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and decoded bytes.

    Columns named in ``more`` are kept beside them.
    """
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *more)
