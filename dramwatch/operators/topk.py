"""Top-k rows per group without gathering a whole group in one task.

Rows are first ranked inside (group, salt) pieces and only each piece's top k
survive; the global top k of a group is always among them, so the second
ranking sees at most ``k * salt_buckets`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
          salt_cols: Sequence[str], rank_col: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them 1..k.

    ``order`` must be a total order (end it with a unique column) so that
    ties resolve the same way on every run.  ``salt_cols`` spread a group's
    rows over ``salt_buckets`` pieces for the first pass.
    """
    salt = F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets))
    local_w = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    local = (df.withColumn("_salt", salt)
             .withColumn("_local_rank", F.row_number().over(local_w))
             .filter(F.col("_local_rank") <= k)
             .drop("_local_rank", "_salt"))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return local.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
