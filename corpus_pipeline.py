"""Corpus preparation: from raw documents to token ids in five stages.

Each stage takes (spark, docs, data folder) and returns the documents it keeps;
``run`` writes every stage's result and starts the next one from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dramwatch.llm import bpe, decontamination, exact_copies, near_copies, quality
from dramwatch.llm.queries import GOOD, vocabulary_file
from dramwatch.llm.texts import bound_batches, read_table, store, whole_text


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id isn't among ``dropped``; those without an id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality network, trained on the folder's labels, rejects.

    Without any label to train on, all documents stay.
    """
    bound_batches(spark)
    model = quality.fit(docs, read_table(spark, folder, "labels"))
    if not quality.is_trained(model):
        return docs
    return (docs.withColumn("_score", quality.quality_score(spark, whole_text(), model))
            .where(F.col("_score") >= GOOD).select(docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id.

    A row that was delivered several times, with the same id and text, stays once.
    """
    bound_batches(spark)
    groups = store(exact_copies.copy_groups(docs), "copy-groups")
    kept = _without(docs, groups.where("not kept"))
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    # Only these rows are compared by text again; most tables have none.
    again = (kept.join(repeated, "doc_id", "left_semi")
             .withColumn("_text", F.sha2(whole_text(), 256)).dropDuplicates(["doc_id", "_text"]))
    return _without(kept, repeated).unionByName(again.select(docs.columns))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    bound_batches(spark)
    return _without(docs, near_copies.near_copy_groups(docs).where("not kept"))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark."""
    bound_batches(spark)
    return _without(docs, decontamination.find_leaks(docs, read_table(spark, folder, "benchmark")))


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document, with digests to check them by."""
    bound_batches(spark)
    vocabulary = bpe.ByteBPE(spark, vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode_documents(docs.select("doc_id", "text"), vocabulary)
    return bpe.token_digests(encoded, "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("byte-level BPE", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the documents that every stage keeps."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
