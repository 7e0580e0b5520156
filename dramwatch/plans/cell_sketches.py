"""Distinct faulty memory cells of any period, from small daily summaries.

A summary is a HyperLogLog sketch of a server's cells on one day.  Sketches of several
days merge into one of their union, so no period needs the logs again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dramwatch.plans.fleet import FleetData
from dramwatch.plans.reliability import CELL
from dramwatch.sources.sinks import write_table

# 2**14 registers: a standard error of 0.8% and at most about 8 KB for each server and day.
PRECISION = 14
SUMMARY = "server_id bigint, records bigint, cells binary, event_date date"
# First date and the date after the last.
PERIODS = [("2025-01-01", "2025-02-01"), ("2025-02-01", "2025-03-01"), ("2025-03-01", "2025-04-01"),
           ("2025-01-01", "2025-04-01")]


def store_daily_cells(data: FleetData, path: str) -> None:
    """Write one summary per server and date; dates that are stored already are replaced."""
    # Counting by cell first splits a storm over tasks, and each cell is hashed once a day.
    cells = (data.ce.filter(F.col("col_addr").isNotNull())
             .groupBy("server_id", "event_date", F.xxhash64(*CELL).alias("cell"))
             .agg(F.count(F.lit(1)).alias("records")))
    daily = cells.groupBy("server_id", "event_date").agg(
        F.sum("records").alias("records"), F.hll_sketch_agg("cell", PRECISION).alias("cells"))
    write_table(daily.select("server_id", "records", "cells", "event_date"), path, "event_date")


def distinct_cells(spark: SparkSession, path: str, periods: Sequence[tuple[str, str]] = PERIODS) -> DataFrame:
    """Records and about how many distinct cells each server had in each period.

    Periods may overlap; only the dates that they cover are read.
    """
    spans = F.array(*[F.struct(F.lit(a).cast("date").alias("period_start"), F.lit(b).cast("date").alias("period_end"))
                      for a, b in periods])
    daily = (spark.read.schema(SUMMARY).parquet(path)
             .filter((F.col("event_date") >= min(a for a, _ in periods))
                     & (F.col("event_date") < max(b for _, b in periods))))
    inside = F.filter(spans, lambda p: (p["period_start"] <= F.col("event_date"))
                      & (F.col("event_date") < p["period_end"]))
    return (daily.select("server_id", "records", "cells", F.explode(inside).alias("_p"))
            .groupBy("server_id", "_p.period_start", "_p.period_end")
            .agg(F.sum("records").alias("records"),
                 F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("approx_cells")))
