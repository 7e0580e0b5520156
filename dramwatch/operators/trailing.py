"""Trailing windows at daily cutoffs.

Cutoffs are UTC midnights and a window of ``n`` days ends at the cutoff:
``(c - n days, c]``.  Events are first reduced to per-(key, cutoff-day)
partial aggregates, where cutoff day ``d`` collects events in ``(d-1, d]``.

* Additive measures (counts, sums, min, max) spread each day row to the n
  cutoffs whose windows contain it and re-aggregate: an n-fold copy of a
  table that is already reduced to one row per key and day.
* Distinct counts are not additive.  Each distinct (key, item, day) is active
  for cutoffs ``[day, day + n)``, cut short by the item's next occurrence, so
  the number of active items at a cutoff is a running sum of +1/-1 events --
  no n-fold copy and no set ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spread_to_cutoffs(df: DataFrame, day_col: str, n_days: int,
                      out_col: str = "cutoff_day", offset_col: str = "_offset",
                      keys: Sequence[str] = ()) -> DataFrame:
    """Copy each row to cutoff days ``day .. day + n_days - 1``.

    With ``keys`` the rows of a key are brought together first, so that grouping
    the copies by key and cutoff shuffles none of them.
    """
    if keys:
        df = df.repartition(*keys)
    return (df.withColumn(offset_col, F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))))
            .withColumn(out_col, F.col(day_col) + F.col(offset_col)))


def trailing_distinct_counts(items: DataFrame, keys: Sequence[str], level_col: str,
                             item_col: str, day_col: str, n_days: int, levels: Sequence[str],
                             cutoffs: DataFrame, cutoff_col: str = "cutoff_day") -> DataFrame:
    """Distinct items per key and level in the n-day window of each cutoff.

    ``items`` holds (keys, level, item, day) occurrences (repeats allowed);
    ``cutoffs`` holds the (keys, cutoff day) rows wanted.  Returns one row per
    wanted cutoff with a count for each of ``levels``.
    """
    keys = list(keys)
    # Dealt out by item, repeats and next occurrences are both found without another shuffle.
    occ = items.select(*keys, level_col, item_col, day_col) \
        .repartition(*keys, level_col, item_col).distinct()
    w = Window.partitionBy(*keys, level_col, item_col).orderBy(day_col)
    nxt = F.lead(day_col).over(w)
    end_excl = F.least(F.col(day_col) + F.lit(n_days),
                       F.coalesce(nxt, F.col(day_col) + F.lit(n_days)))
    events = occ.withColumn("_end", end_excl).select(*keys, level_col, F.explode(F.array(
        F.struct(F.col(day_col).alias("_d"), F.lit(1).alias("_delta")),
        F.struct(F.col("_end").alias("_d"), F.lit(-1).alias("_delta")))).alias("_e"))
    deltas = events.groupBy(*keys, F.col("_e._d").alias("_d")).agg(
        *[F.sum(F.when(F.col(level_col) == lv, F.col("_e._delta")).otherwise(0)).alias(lv)
          for lv in levels])
    wanted = cutoffs.select(*keys, F.col(cutoff_col).alias("_d"),
                            *[F.lit(0).cast("long").alias(lv) for lv in levels],
                            F.lit(True).alias("_wanted"))
    # A key has at most one row per day here, so all of them fit one task.
    merged = (deltas.withColumn("_wanted", F.lit(False)).unionByName(wanted)
              .repartition(*keys).groupBy(*keys, "_d")
              .agg(*[F.sum(lv).alias(lv) for lv in levels], F.max("_wanted").alias("_wanted")))
    upto = Window.partitionBy(*keys).orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    return (merged.select(*keys, F.col("_d").alias(cutoff_col), "_wanted",
                          *[F.sum(lv).over(upto).alias(lv) for lv in levels])
            .filter("_wanted").drop("_wanted"))
