"""Keeping the feature table right as late log rows arrive.

A feature table built from the rows that had arrived by time T is brought
up to date with the rows that arrived in (T, T2]:

1. the late rows name the samples they can change -- their server at the
   cutoffs whose trailing week holds the row's event time;
2. only those samples are recomputed, from every row arrived by T2 (and
   only the weeks they need);
3. recomputed samples that differ from the stored ones replace them, by
   rewriting just the cutoff-date partitions that hold a change;
4. the arrival time merged up to is recorded with the table, so running the
   same merge again finds nothing to do.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dramwatch.plans import features
from dramwatch.plans.features import FEATURE_COLUMNS, KEY, day_index
from dramwatch.plans.fleet import FleetData
from dramwatch.session import ensure_checkpoint_dir
from dramwatch.sources.sinks import write_table

MARKER = "_merged_through"
WINDOW_DAYS = 7


def build_feature_table(spark: SparkSession, root: str, path: str, arrived_until: str) -> None:
    """Write the feature table as known at ``arrived_until``."""
    data = FleetData(spark, root, arrived_until=arrived_until)
    table = features.feature_table(data, features.grid_for(data))
    write_table(_dated(table), path, "cutoff_date", gather=True)
    _write_marker(spark, path, arrived_until)


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("cutoff_date", F.date_from_unix_date(F.col("cutoff_day").cast("int")))


def _write_marker(spark: SparkSession, path: str, through: str) -> None:
    spark.createDataFrame([(json.dumps({"merged_through": through}),)], "m string") \
        .coalesce(1).write.mode("overwrite").text(f"{path}/{MARKER}")


def merged_through(spark: SparkSession, path: str) -> str | None:
    try:
        return json.loads(spark.read.text(f"{path}/{MARKER}").first()[0])["merged_through"]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def affected_samples(late: FleetData, grid: DataFrame) -> DataFrame:
    """(server_id, cutoff_day) samples whose windows hold a late row's event time."""
    def days(df, time_col):
        return df.select("server_id", day_index(time_col).alias("_d"))
    touched = (days(late.ce, "collect_time").unionByName(days(late.mce, "collect_time"))
               .unionByName(days(late.kernel, "logged_at"))
               .unionByName(days(late.sel, "event_time"))
               .unionByName(days(late.sensors, "read_at"))
               .distinct())
    spread = touched.select("server_id", F.explode(F.sequence(
        F.col("_d"), F.col("_d") + F.lit(WINDOW_DAYS - 1))).alias("cutoff_day")).distinct()
    return grid.join(spread, KEY, "left_semi")


def merge_late_rows(spark: SparkSession, root: str, path: str, since: str,
                    until: str) -> int:
    """Upsert the samples changed by rows arriving in (since, until]; returns changes.

    A table that records how far it was merged goes on from there, whatever ``since`` says,
    so no arrivals are left out.
    """
    done = merged_through(spark, path)
    if done is not None:
        if done >= until:
            return 0
        since = done
    ensure_checkpoint_dir(spark)
    late = FleetData(spark, root, arrived_after=since, arrived_until=until)
    grid = features.grid_for(late)
    affected = affected_samples(late, grid).checkpoint(eager=True)
    lo = affected.agg(F.min("cutoff_day")).first()[0]
    if lo is None:
        _write_marker(spark, path, until)
        return 0
    start = dt.datetime(1970, 1, 1) + dt.timedelta(days=int(lo) - WINDOW_DAYS - 1)
    full = FleetData(spark, root, since=start.isoformat(sep=" "), arrived_until=until)
    fresh = features.feature_table(full, affected)
    stored = spark.read.parquet(path).select(*KEY, *FEATURE_COLUMNS)
    same = None
    for c in FEATURE_COLUMNS:
        eq = fresh[c].eqNullSafe(stored[c])
        same = eq if same is None else same & eq
    changed = (fresh.join(stored, [fresh[k] == stored[k] for k in KEY], "left")
               .filter(~same).select(*[fresh[c] for c in [*KEY, *FEATURE_COLUMNS]]))
    changed = changed.checkpoint(eager=True)
    n = changed.count()
    if n:
        dates = _dated(changed).select("cutoff_date").distinct()
        old = spark.read.parquet(path).join(dates, "cutoff_date", "left_semi")
        kept = old.join(changed.select(*KEY), KEY, "left_anti").select(
            *KEY, *FEATURE_COLUMNS, "cutoff_date")
        merged = kept.unionByName(_dated(changed)).checkpoint(eager=True)
        write_table(merged, path, "cutoff_date", gather=True)
    _write_marker(spark, path, until)
    return n


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return features.with_cutoff(df.select(*KEY, *FEATURE_COLUMNS))
