"""Kaplan-Meier survival estimates from (duration, event) pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(subjects: DataFrame, duration_col: str = "days",
                 event_col: str = "event") -> DataFrame:
    """One row per distinct duration: at_risk, events, censored and survival.

    Subjects are first reduced to one row per duration (a map-side
    aggregate), so the ordered running products run over a table no longer
    than the number of distinct durations.
    """
    per_d = (subjects.groupBy(duration_col)
             .agg(F.count_if(F.col(event_col)).alias("events"),
                  F.count_if(~F.col(event_col)).alias("censored")))
    ordered = Window.orderBy(duration_col)
    after = Window.orderBy(F.col(duration_col).desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    with_risk = per_d.withColumn("at_risk", F.sum(F.col("events") + F.col("censored"))
                                 .over(after).cast("long"))
    factor = F.lit(1.0) - F.col("events") / F.col("at_risk")
    return (with_risk.withColumn("survival", F.product(factor).over(
                ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .select(F.col(duration_col).cast("int").alias(duration_col), "at_risk",
                    F.col("events").cast("long").alias("events"),
                    F.col("censored").cast("long").alias("censored"), "survival"))
