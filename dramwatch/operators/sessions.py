"""Gap sessions and consecutive runs over per-key time buckets.

Sessionising raw rows needs every row of a key in one sorted partition.  When
the bucket width is at most the gap, all rows of a bucket are less than a gap
apart and belong to one session, so sessions can be found on bucket
summaries (first and last time per key and bucket) -- a table bounded by the
time span, not by the number of rows of a busy key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dramwatch.functions.timecols import micros


def number_gap_sessions(buckets: DataFrame, keys: Sequence[str], bucket_col: str,
                        first_col: str, last_col: str, gap_us: int,
                        out_col: str = "session_no") -> DataFrame:
    """Add a 1-based session number to bucket summaries of width <= gap.

    A bucket starts a new session when its first time is more than ``gap_us``
    after the previous bucket's last time; equal or exactly-gap differences
    stay in the session.
    """
    w = Window.partitionBy(*keys).orderBy(bucket_col)
    prev_last = F.lag(micros(last_col)).over(w)
    starts = F.when(prev_last.isNull() | (micros(first_col) - prev_last > F.lit(gap_us)), 1) \
        .otherwise(0)
    return (buckets.withColumn("_starts", starts)
            .withColumn(out_col, F.sum("_starts").over(
                w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
            .drop("_starts"))


def number_runs(df: DataFrame, keys: Sequence[str], index_col: str,
                out_col: str = "run_id") -> DataFrame:
    """Label maximal runs of consecutive integers in ``index_col`` per key.

    Within a run ``index - row_number`` is constant, so it names the run.
    """
    w = Window.partitionBy(*keys).orderBy(index_col)
    return df.withColumn(out_col, F.col(index_col) - F.row_number().over(w))
