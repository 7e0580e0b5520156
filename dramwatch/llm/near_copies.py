"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles.  Of each of its minima only the
low bits are kept, packed into a short signature.  Documents that agree in a band
of minima are candidates; the similarity estimated from the signatures, corrected
for bits that agree by chance, then groups them into families.  Within a family
links are confirmed on the full shingle sets.

Neither step lists all pairs of a group.  Each walks from member to member over
those not reached yet and passes on a star.  Groups too large for one task are
split into blocks, and every pair of blocks is walked in a task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dramwatch.llm.components import connected_components
from dramwatch.llm.texts import mix, store, whole_text, window_hashes, word_hashes

SHINGLE = 5
PERCENT = 75            # links need 100 * shared >= PERCENT * united shingles
BANDS, ROWS = 40, 5     # misses one pair in 50,000 at 75% and far fewer above
BITS = 4                # low bits kept of each minimum
MARGIN = 0.16           # five standard deviations of the estimate at 75%
BLOCK_MEMBERS = 4000    # signatures compared in one task
BLOCK_SHINGLES = 2_000_000

_SEEDS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle."""
    words = word_hashes(text.encode().lower())
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def minima(own: np.ndarray) -> np.ndarray:
    """Least value of a shingle set under each hash function."""
    short = (own >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_SEEDS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        part = np.multiply.outer(_SEEDS, short[at:at + 1024])
        np.minimum(out, part.min(axis=1), out=out)
    return out


SKETCH = "struct<n:bigint,digest:binary,signature:binary,bands:array<bigint>>"


def sketch(text: Column) -> Column:
    """Size and digest of a text's shingle set, its packed signature and band keys."""
    @F.arrow_udf(SKETCH)
    def build(texts: pa.Array) -> pa.Array:
        sizes, digests, signatures, bands = [], [], [], []
        for t in texts:
            own = shingles(t.as_py() or "")
            sizes.append(len(own))
            digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            if not len(own):
                signatures.append(b"")
                bands.append([])
                continue
            least = minima(own)
            low = (mix(least.astype(np.uint64)) & np.uint64(15)).astype(np.uint8)
            signatures.append((low[0::2] << 4 | low[1::2]).tobytes())
            keys = np.arange(BANDS, dtype=np.uint64)
            for row in least.astype(np.uint64).reshape(BANDS, ROWS).T:
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
            bands.append(keys.view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["n", "digest", "signature", "bands"])

    return build(text)


def walk(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Stars (first member, other member) that connect the same members as all links would."""
    rest = np.arange(n)
    while len(rest):
        root, rest = int(rest[0]), rest[1:]
        todo = [root]
        while todo and len(rest):
            hit = linked(todo.pop(), rest)
            new = rest[hit].tolist()
            if new:
                rest = rest[~hit]
                todo += new
                yield from ((root, x) for x in new)


def estimated_links(signatures: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which members have an estimated similarity near or above the threshold."""
    packed = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)
    chance = 1 / (1 << BITS)
    needed = (PERCENT / 100 - MARGIN) * (1 - chance) + chance

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        differ = packed[rest] ^ packed[i]
        equal = np.count_nonzero(differ & 15 == 0, axis=1) + np.count_nonzero(differ & 240 == 0, axis=1)
        return equal >= needed * len(_SEEDS)

    return linked


def confirmed_links(sets: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which members are similar enough by their full shingle sets."""
    sizes = np.array([len(s) for s in sets])
    vocabulary, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    mark = np.zeros(len(vocabulary), np.int32)
    held: list = [np.arange(len(sets)), flat]

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        if 2 * len(rest) < len(held[0]):      # read only members still to be reached
            held[:] = rest, np.concatenate([flat[starts[m]:starts[m] + sizes[m]] for m in rest])
        own = flat[starts[i]:starts[i] + sizes[i]]
        mark[own] = 1
        members = held[0]
        shared = np.add.reduceat(mark[held[1]], np.cumsum(sizes[members]) - sizes[members])
        mark[own] = 0
        shared = shared[np.searchsorted(members, rest)]
        return 100 * shared >= PERCENT * (sizes[i] + sizes[rest] - shared)

    return linked


def _stars(links_of: Callable, value: str):
    """Walk each run of rows with one group key; rows must come sorted by it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, values = None, [], []
        out: list[tuple[int, int]] = []

        def finish() -> None:
            if len(ids) > 1:
                order = sorted(range(len(ids)), key=ids.__getitem__)
                found = walk(len(ids), links_of([values[i] for i in order]))
                out.extend((ids[order[a]], ids[order[b]]) for a, b in found)

        for batch in batches:
            for k, i, v in zip(batch["group"].to_pylist(), batch["id"].to_pylist(), batch[value].to_pylist()):
                if k != key:
                    finish()
                    key, ids, values = k, [], []
                ids.append(i)
                values.append(v)
            if out:
                yield pa.record_batch([pa.array([a for a, _ in out]), pa.array([b for _, b in out])], names=["a", "b"])
                out.clear()
        finish()
        if out:
            yield pa.record_batch([pa.array([a for a, _ in out]), pa.array([b for _, b in out])], names=["a", "b"])
    return run


def _blocks(members: DataFrame, parts: Column) -> DataFrame:
    """Put each member (``key``, ``id``) into the groups where it meets all others of its key.

    A key with one part is one group.  With more, a member meets its own part
    and every other one in separate groups.
    """
    own = F.pmod(F.xxhash64("id"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    return (members.select("*", own.alias("own"), other.alias("other"))
            .withColumn("group", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
            .drop("own", "other"))


def _shingle_sets(texts: list[str]) -> Callable[[int, np.ndarray], np.ndarray]:
    return confirmed_links([shingles(t) for t in texts])


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document the group of near copies that links lead to.

    Returns the id, ``n_shingles``, ``component_id`` (the least id that can be
    reached over links) and ``kept`` (whether that is the document itself).
    Documents without words are linked with nothing.  Ids must be unique; rows
    without an id are left out, as nothing could refer to them.
    """
    rows = (docs.where(F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("id"), whole_text(text).alias("text")))
    sketches = store(rows.select("id", sketch(F.col("text")).alias("s")).select("id", "s.*"), "sketches")
    filled = sketches.where("n > 0")
    # Documents with equal shingle sets go on as one, the one with the least id.
    leads = filled.groupBy("digest").agg(F.min("id").alias("lead"))
    own = filled.join(leads.select(F.col("lead").alias("id")), "id", "left_semi")

    bands = own.select("id", F.explode("bands").alias("key"))
    buckets = bands.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / BLOCK_MEMBERS)
    met = _blocks(bands.join(buckets, "key"), parts).select("group", "id")
    candidates = (met.join(own.select("id", "signature"), "id").repartition("group")
                  .sortWithinPartitions("group").select("group", "id", "signature"))
    likely = candidates.mapInArrow(_stars(estimated_links, "signature"), "a long, b long")

    families = connected_components(likely).withColumnRenamed("component", "key")
    sized = families.join(own.select("id", "n"), "id")
    totals = sized.groupBy("key").agg(F.sum("n").alias("total"))
    parts = F.ceil(F.col("total") / BLOCK_SHINGLES)
    met = _blocks(families.join(totals, "key"), parts).select("group", "id")
    compared = (rows.join(met, "id").repartition("group")
                .sortWithinPartitions("group").select("group", "id", "text"))
    links = compared.mapInArrow(_stars(_shingle_sets, "text"), "a long, b long")

    found = connected_components(links).select(F.col("id").alias("lead"), "component")
    groups = leads.join(found, "lead", "left").select("digest", F.coalesce("component", "lead").alias("component"))
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return (sketches.select("id", "n", "digest").join(groups, "digest", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))
