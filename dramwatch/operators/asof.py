"""As-of lookup: for each row, the latest reading at or before it, if fresh.

Each reading is valid from its own time until the next reading of the same
key or until it is ``max_age`` old, whichever comes first.  These validity
intervals do not overlap, so every left row matches at most one reading and
no per-row "pick the latest" step is needed.  Intervals are cut into buckets
of width ``max_age`` (an interval touches at most two), making the lookup an
equi-join on (key, bucket) with a residual time filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dramwatch.functions.timecols import floor_div, micros


def latest_at_or_before(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                        right_time: str, max_age_us: int) -> DataFrame:
    """Left-join ``right`` (one row per key and time) to ``left`` as of ``left_time``.

    Right-side columns other than ``keys`` must not clash with left columns;
    they are null for left rows with no fresh reading.
    """
    if max_age_us <= 0:
        raise ValueError("max_age must be positive")
    w = Window.partitionBy(*keys).orderBy(right_time)
    r = right.withColumn("_r_us", micros(right_time)) \
        .withColumn("_next_us", F.lead(micros(right_time)).over(w))
    end_us = F.col("_r_us") + F.lit(max_age_us)
    r = r.withColumn("_bucket", F.explode(F.sequence(floor_div(F.col("_r_us"), max_age_us),
                                                     floor_div(end_us, max_age_us))))
    l_ = left.withColumn("_l_us", micros(left_time)) \
        .withColumn("_bucket", floor_div(F.col("_l_us"), max_age_us))
    cond = [l_[k] == r[k] for k in keys] + [
        l_["_bucket"] == r["_bucket"],
        l_["_l_us"] >= r["_r_us"],
        l_["_l_us"] <= r["_r_us"] + F.lit(max_age_us),
        r["_next_us"].isNull() | (l_["_l_us"] < r["_next_us"]),
    ]
    joined = l_.join(r, cond, "left")
    right_cols = [c for c in right.columns if c not in keys]
    return joined.select(*[l_[c] for c in left.columns], *[r[c] for c in right_cols])
