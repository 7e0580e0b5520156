"""Numbering each key's rows in a total order without one task per key.

Rows are counted per (key, bucket), a running sum over those counts gives
each bucket's offset, and rows are numbered inside their bucket.  The bucket
must be a non-decreasing function of the leading sort column, so ordering
by bucket first does not change the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_numbers(df: DataFrame, keys: Sequence[str], bucket: Column,
                     order: Sequence[Column], out_col: str = "seq") -> DataFrame:
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    wo = Window.partitionBy(*keys).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_c").over(wo), F.lit(0))) \
        .drop("_c")
    wi = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    numbered = b.withColumn("_rn", F.row_number().over(wi))
    return (numbered.join(offsets, [*keys, "_bucket"])
            .withColumn(out_col, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_rn", "_offset"))
