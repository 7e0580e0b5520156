"""Episodes in time: error bursts, storms, telemetry outages, rack clusters.

All of them group ordered events by the distance to their neighbour.  Raw
rows are first reduced to time buckets no wider than the gap (see
``operators.sessions``), so the ordered step runs over bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dramwatch.functions.timecols import (
    US_PER_HOUR, floor_bucket, hours_between, micros, parse_duration_us)
from dramwatch.operators.sessions import number_gap_sessions, number_runs
from dramwatch.oracle_sql import CLEAN_CE, FAILURES
from dramwatch.plans.fleet import FleetData


def ce_bursts(ce: DataFrame, gap="6 hours") -> DataFrame:
    """Bursts of each server's corrected errors separated by quiet gaps > gap."""
    gap_us = parse_duration_us(gap)
    by_dimm = (ce.withColumn("_b", floor_bucket("collect_time", gap_us))
               .groupBy("server_id", "_b", "dimm_slot")
               .agg(F.count(F.lit(1)).alias("_r"), F.sum("error_count").alias("_e"),
                    F.min("collect_time").alias("_first"), F.max("collect_time").alias("_last")))
    buckets = by_dimm.groupBy("server_id", "_b").agg(F.min("_first").alias("_first"),
                                                     F.max("_last").alias("_last"))
    numbered = number_gap_sessions(buckets, ["server_id"], "_b", "_first", "_last", gap_us,
                                   "burst_no").select("server_id", "_b", "burst_no")
    return (by_dimm.join(numbered, ["server_id", "_b"])
            .groupBy("server_id", "burst_no")
            .agg(F.min("_first").alias("burst_start"), F.max("_last").alias("burst_end"),
                 F.sum("_r").cast("long").alias("records"),
                 F.sum("_e").cast("long").alias("errors"),
                 F.countDistinct("dimm_slot").alias("dimms")))


def ce_storm_episodes(ce: DataFrame, min_errors: int = 100) -> DataFrame:
    """Maximal runs of consecutive UTC hours with at least min_errors errors."""
    hourly = (ce.withColumn("_h", floor_bucket("collect_time", US_PER_HOUR))
              .groupBy("server_id", "_h").agg(F.sum("error_count").alias("_e")))
    storms = number_runs(hourly.filter(F.col("_e") >= min_errors), ["server_id"], "_h")
    return (storms.groupBy("server_id", "run_id")
            .agg(F.min("_h").alias("_first"), F.max("_h").alias("_last"),
                 F.count(F.lit(1)).alias("hours"), F.sum("_e").cast("long").alias("errors"),
                 F.max("_e").cast("long").alias("peak_errors"))
            .select("server_id",
                    F.timestamp_micros(F.col("_first") * F.lit(US_PER_HOUR)).alias("episode_start"),
                    F.timestamp_micros((F.col("_last") + 1) * F.lit(US_PER_HOUR))
                    .alias("episode_end"),
                    "hours", "errors", "peak_errors"))


def sensor_gaps(readings: DataFrame, min_gap="12 hours") -> DataFrame:
    """Consecutive readings of a sensor more than min_gap apart.

    Inside a bucket of width min_gap no two readings are that far apart, so
    gaps only occur between the last reading of one non-empty bucket and the
    first of the next.
    """
    gap_us = parse_duration_us(min_gap)
    keys = ["server_id", "sensor"]
    buckets = (readings.withColumn("_b", floor_bucket("read_at", gap_us))
               .groupBy(*keys, "_b").agg(F.min("read_at").alias("_first"),
                                         F.max("read_at").alias("_last")))
    w = Window.partitionBy(*keys).orderBy("_b")
    prev = F.lag("_last").over(w)
    gaps = buckets.withColumn("gap_start", prev).filter(
        micros("_first") - micros("gap_start") > F.lit(gap_us))
    return gaps.select(*keys, "gap_start", F.col("_first").alias("gap_end"),
                       hours_between("_first", "gap_start").alias("gap_hours"))


def rack_failure_clusters(failures: DataFrame, servers: DataFrame, gap="7 days") -> DataFrame:
    """Racks where several servers failed within gap of each other."""
    gap_us = parse_duration_us(gap)
    f = failures.join(servers.select("server_id", "rack"), "server_id")
    w = Window.partitionBy("rack").orderBy("failure_time", "server_id")
    prev = F.lag("failure_time").over(w)
    starts = F.when(prev.isNull() | (micros("failure_time") - micros(prev) > F.lit(gap_us)), 1) \
        .otherwise(0)
    labelled = f.withColumn("_s", starts).withColumn(
        "_cluster", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (labelled.groupBy("rack", "_cluster")
            .agg(F.min("failure_time").alias("cluster_start"),
                 F.max("failure_time").alias("cluster_end"),
                 F.count(F.lit(1)).alias("failures"),
                 F.countDistinct("server_id").alias("servers"),
                 F.array_sort(F.collect_set("server_id")).alias("server_ids"))
            .filter(F.col("servers") >= 2)
            .select("rack", "cluster_start", "cluster_end", "failures", "servers", "server_ids"))


def run_ce_bursts(data: FleetData) -> DataFrame:
    return ce_bursts(data.ce)


def run_sensor_gaps(data: FleetData) -> DataFrame:
    return sensor_gaps(data.sensors)


# Reference SQL (DuckDB).
CE_BURSTS_SQL = f"""
WITH {CLEAN_CE},
o AS (SELECT *, CASE WHEN lag(collect_time) OVER w IS NULL
                       OR epoch_us(collect_time) - epoch_us(lag(collect_time) OVER w) > 6 * 3600e6
                     THEN 1 ELSE 0 END AS s
      FROM ce WINDOW w AS (PARTITION BY server_id ORDER BY collect_time)),
b AS (SELECT *, sum(s) OVER (PARTITION BY server_id ORDER BY collect_time, s DESC
                             ROWS UNBOUNDED PRECEDING) AS burst_no FROM o)
SELECT server_id, burst_no::BIGINT AS burst_no, min(collect_time) AS burst_start,
  max(collect_time) AS burst_end, count(*)::BIGINT AS records, sum(error_count)::BIGINT AS errors,
  count(DISTINCT dimm_slot)::BIGINT AS dimms
FROM b GROUP BY server_id, burst_no
"""

CE_STORM_EPISODES_SQL = f"""
WITH {CLEAN_CE},
h AS (SELECT server_id, epoch_us(collect_time) // 3600000000 AS hr, sum(error_count) AS e
      FROM ce GROUP BY ALL HAVING sum(error_count) >= 100),
r AS (SELECT *, hr - row_number() OVER (PARTITION BY server_id ORDER BY hr) AS run FROM h)
SELECT server_id, make_timestamptz(min(hr) * 3600000000) AS episode_start,
  make_timestamptz((max(hr) + 1) * 3600000000) AS episode_end, count(*)::BIGINT AS hours,
  sum(e)::BIGINT AS errors, max(e)::BIGINT AS peak_errors
FROM r GROUP BY server_id, run
"""

SENSOR_GAPS_SQL = """
WITH r AS (SELECT DISTINCT server_id, sensor, read_at FROM sensor_readings),
l AS (SELECT *, lag(read_at) OVER (PARTITION BY server_id, sensor ORDER BY read_at) AS prev FROM r)
SELECT server_id, sensor, prev AS gap_start, read_at AS gap_end,
  (epoch_us(read_at) - epoch_us(prev)) / 3600e6 AS gap_hours
FROM l WHERE epoch_us(read_at) - epoch_us(prev) > 12 * 3600e6
"""

RACK_FAILURE_CLUSTERS_SQL = f"""
WITH {FAILURES},
f AS (SELECT f.*, s.rack FROM failures f JOIN servers s USING (server_id)),
o AS (SELECT *, CASE WHEN lag(failure_time) OVER w IS NULL
                       OR epoch_us(failure_time) - epoch_us(lag(failure_time) OVER w) > 7 * 86400e6
                     THEN 1 ELSE 0 END AS s
      FROM f WINDOW w AS (PARTITION BY rack ORDER BY failure_time, server_id)),
c AS (SELECT *, sum(s) OVER (PARTITION BY rack ORDER BY failure_time, server_id
                             ROWS UNBOUNDED PRECEDING) AS cl FROM o)
SELECT rack, min(failure_time) AS cluster_start, max(failure_time) AS cluster_end,
  count(*)::BIGINT AS failures, count(DISTINCT server_id)::BIGINT AS servers,
  list_sort(list(DISTINCT server_id)) AS server_ids
FROM c GROUP BY rack, cl HAVING count(DISTINCT server_id) >= 2
"""
