"""Range joins keyed by entity: rows whose time falls in a window around an anchor.

Spark has no range-join strategy, and a join on the entity alone pairs every
anchor with every row of a busy server.  Both sides are therefore cut into
time buckets: a row lands in one bucket, an anchor is copied to each bucket
its window touches, and the join is an equi-join on (entity, bucket) with the
exact bounds as a residual filter.  Work grows with the rows inside the
windows, not with the rows per server.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramwatch.functions.timecols import US_PER_DAY, floor_div, micros


def join_in_window(anchors: DataFrame, rows: DataFrame, keys: Sequence[str], anchor_time: str,
                   row_time: str, before_us: int, after_us: int, lower_closed: bool = True,
                   upper_closed: bool = False, bucket_us: int = US_PER_DAY) -> DataFrame:
    """Pairs of (anchor, row) with equal keys and row time in the anchor's window.

    The window is ``[a - before_us, a + after_us]`` with each end open or
    closed as requested; ``a`` is the anchor time.  Column names of the two
    sides must not clash apart from ``keys``.
    """
    a_us = micros(anchor_time)
    lo_b = floor_div(a_us - F.lit(before_us), bucket_us)
    hi_b = floor_div(a_us + F.lit(after_us), bucket_us)
    left = anchors.withColumn("_bucket", F.explode(F.sequence(lo_b, hi_b)))
    right = rows.withColumn("_bucket", floor_div(micros(row_time), bucket_us))
    joined = left.join(right, [*keys, "_bucket"], "inner")
    r_us, a_us = micros(F.col(row_time)), micros(F.col(anchor_time))
    lo = a_us - F.lit(before_us)
    hi = a_us + F.lit(after_us)
    cond = (r_us >= lo) if lower_closed else (r_us > lo)
    cond = cond & ((r_us <= hi) if upper_closed else (r_us < hi))
    return joined.filter(cond).drop("_bucket")
