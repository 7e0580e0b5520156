"""The text operators applied to the tables of a data folder.

Each function takes (spark, data folder) and reads whole tables.
``TOKENIZER_DIR`` names the folder with the vocabulary files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dramwatch.llm import (
    bpe, decontamination, exact_copies, near_copies, personal_data, quality, repeated_passages,
    secrets, token_counts, url_filters)
from dramwatch.llm.spans import by_pattern, count_kind, listing
from dramwatch.llm.texts import read_table, whole_text

# A document counts as good from this score on.
GOOD = 0.7


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the multilingual byte-level vocabulary and decoded again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = bpe.ByteBPE(spark, vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return bpe.token_digests(bpe.encode_documents(docs, vocabulary))


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind, a digest of the pattern spans and the list of all spans."""
    return found.select("doc_id", *(count_kind(F.col("found"), k).alias(f"n_{k}") for k in kinds),
                        F.sha2(listing(by_pattern(F.col("found"))), 256).alias("base_sha256"),
                        listing(F.col("found")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, payment cards and phone numbers in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    field = personal_data.fit_field(docs)
    found = docs.select("doc_id", personal_data.personal_spans(whole_text(), field).alias("found"))
    return _span_report(found, personal_data.KINDS)


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat in passages of an earlier one, and what is left."""
    kept = repeated_passages.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document which copy of its text stays: the one with the largest id."""
    return exact_copies.copy_groups(read_table(spark, folder, "documents"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials, access keys and long hexadecimal strings in every document."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secrets.secret_spans(whole_text()).alias("found"))
    return _span_report(found, secrets.KINDS)


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in tokens, and whether it exceeds a 4096-token context."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.document_lengths(docs, vocabulary_file("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of near copies it belongs to."""
    return near_copies.near_copy_groups(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a network trained on the labels that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", quality.held_out().alias("held_out"),
                         quality.quality_score(spark, whole_text(), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of document and benchmark item that leaked into it, also with other numbers or names."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"),
                                      read_table(spark, folder, "benchmark"))


# Hosts and paths that a crawl keeps or leaves out.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the rules allow or block each page's URL, and which rule decided."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
