"""Shared steps of the text operators: reading tables, bounded batches, stored results."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dramwatch.session import run_dir

# Rows and bytes handed to a Python worker at once.  Texts can be long, so
# the row limit alone would not bound a worker's memory.
BATCH_ROWS = 1000
BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder, with worker batches bounded for long texts."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def whole_text(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the session's shared work folder and read it back.

    Later steps start from these files, so a lost executor costs a reread and
    not the work before it.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_hashes(text: str | bytes) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space (space and \\t to \\r)."""
    return hash_words((text.encode() if isinstance(text, str) else text).split())


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not words:
        return np.empty(0, np.uint64)
    column = np.empty(len(words), object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


# An odd multiplier, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_powers = {b: np.ones(1, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and grown as longer texts come."""
    if len(_powers[base]) < n:
        steps = np.full(2 * n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def running_hash(words: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads the hash of any run of words."""
    out = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers_of(BASE, len(words)), out=out[1:])
    return out


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words from each start to before each end, wherever they stand."""
    back = _powers_of(pow(BASE, -1, 1 << 64), len(running))
    return mix((running[ends] - running[starts]) * back[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    running = running_hash(words)
    back = _powers_of(pow(BASE, -1, 1 << 64), n)
    return mix((running[size:] - running[:n]) * back)
