"""Removal of passages that repeat across documents, over a compacted De Bruijn graph.

Every run of ``WINDOW`` words is an edge of the graph.  Consecutive edges of a
document that share their least k-mer, the anchor, are compacted into one path,
so a document is a few paths instead of thousands of edges, and equal passages
are cut into equal paths wherever they stand.  Joins on anchors and paths find
repeated paths.  Only where paths of one anchor branch, at the ends of a repeated
passage, are single edges compared.  Every finding carries its document and
position, and needs anchor and edge (or path) to agree: 128 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramwatch.llm.texts import running_hash, span_hashes, store, whole_text, window_hashes, word_hashes

WINDOW = 50
ANCHOR = 20


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every run of ``size`` values, by doubling."""
    reach, out = 1, values
    while 2 * reach <= size:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    return np.minimum(out[:len(values) - size + 1], out[size - reach:]) if reach < size else out


def paths(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compacted paths of a text: anchor, path hash, position of the first edge, number of edges."""
    words = word_hashes(text)
    n = len(words) - WINDOW + 1
    if n <= 0:
        none = np.empty(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none
    anchors = _least(window_hashes(words, ANCHOR), WINDOW - ANCHOR + 1)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    edges = np.diff(first, append=n)
    whole = span_hashes(running_hash(words), first, first + edges + WINDOW - 1)
    return anchors[first], whole, first, edges


def _paths_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [paths(t.as_py()) for t in batch["text"]]
        if not found:
            continue
        columns = [np.concatenate(c) for c in zip(*found)]
        ids = np.repeat(batch["id"].to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
        yield pa.record_batch(
            [pa.array(columns[0].view(np.int64)), pa.array(columns[1].view(np.int64)), pa.array(ids),
             pa.array(columns[2].astype(np.int32)), pa.array(columns[3].astype(np.int32))],
            names=["anchor", "path", "id", "first", "edges"])


def _edges_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single edges of the paths that branch."""
    for batch in batches:
        anchors, hashes, ids, places = [], [], [], []
        for i, text, branching in zip(batch["id"], batch["text"], batch["branching"]):
            if not branching.is_valid:
                continue
            edges = window_hashes(word_hashes(text.as_py()), WINDOW)
            own = branching.values
            counts = own.field("edges").to_numpy()
            at = np.concatenate([np.arange(a, a + n) for a, n in zip(own.field("first").to_pylist(), counts)])
            anchors.append(np.repeat(own.field("anchor").to_numpy(), counts))
            hashes.append(edges[at])
            places.append(at)
            ids.append(np.full(len(at), i.as_py()))
        if anchors:
            yield pa.record_batch(
                [pa.array(np.concatenate(anchors)), pa.array(np.concatenate(hashes).view(np.int64)),
                 pa.array(np.concatenate(ids)), pa.array(np.concatenate(places).astype(np.int32))],
                names=["anchor", "edge", "id", "first"])


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = text.as_py().encode().split()
            cover = np.zeros(len(words) + 1, np.int64)
            if spans.is_valid:
                own = spans.values
                np.add.at(cover, own.field("first").to_numpy(), 1)
                np.add.at(cover, own.field("end").to_numpy(), -1)
            stays = np.cumsum(cover[:-1]) == 0
            counts.append(len(words))
            removed.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(compress(words, stays.tolist()) if removed[-1] else words).decode())
        yield pa.record_batch([batch["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the passages that a document with a smaller id has as well.

    A word goes if it lies in a run of ``WINDOW`` words that also starts in a
    document with a smaller id.  Runs are judged on the input, not on what is
    left.  Returns the id, ``n_words``, ``n_removed`` and ``kept_text``, the
    remaining words joined by one space.  Null texts have no words.  Ids must be
    unique; rows without an id are left out, as nothing could refer to them.
    """
    rows = (docs.where(F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("id"), whole_text(text).alias("text")))
    found = store(rows.mapInArrow(_paths_of, "anchor long, path long, id long, first int, edges int"),
                  "passage-paths")
    # Anchors of several documents; where all follow one path nothing branches.
    # These summaries are stored before they are joined: Spark can split the rows
    # of a very common passage over tasks only if neither side is aggregated there.
    shared = store(found.groupBy("anchor").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                   .where("least < most").select("anchor"), "passage-anchors")
    met = store(found.join(shared, "anchor"), "passage-met")
    sources = store(met.groupBy("anchor", "path").agg(F.min("id").alias("source")), "passage-sources")
    forks = store(sources.groupBy("anchor").agg(F.count("*").alias("ways")).where("ways > 1")
                  .select("anchor"), "passage-forks")
    judged = met.join(sources, ["anchor", "path"])
    whole = judged.where("id > source").select(
        "id", "first", (F.col("first") + F.col("edges") + WINDOW - 1).alias("end"))
    branching = (judged.where("id = source").join(forks, "anchor").groupBy("id")
                 .agg(F.collect_list(F.struct("anchor", "first", "edges")).alias("branching")))
    edges = (rows.join(branching, "id", "left")
             .mapInArrow(_edges_of, "anchor long, edge long, id long, first int"))
    repeated = (edges.groupBy("anchor", "edge").agg(F.min("id").alias("source"), F.max("id").alias("most"))
                .where("source < most").drop("most"))
    single = edges.join(repeated, ["anchor", "edge"]).where("id > source").select(
        "id", "first", (F.col("first") + WINDOW).alias("end"))
    spans = (whole.unionByName(single).groupBy("id")
             .agg(F.collect_list(F.struct("first", "end")).alias("spans")))
    return (rows.join(spans, "id", "left")
            .mapInArrow(_kept_words, "id long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_column))
