"""BMC telemetry jobs: hourly series, as-of temperatures and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dramwatch.functions.timecols import US_PER_HOUR, floor_bucket, micros, parse_duration_us
from dramwatch.operators.asof import latest_at_or_before
from dramwatch.oracle_sql import CLEAN_CE
from dramwatch.plans.fleet import FleetData

CE_KEY = ["server_id", "collect_time", "dimm_slot", "rank_id", "bank_id", "row_addr",
          "col_addr", "device_id", "error_count"]


def sensor_hourly_resample(valid: DataFrame, fill_limit="8 hours") -> DataFrame:
    """Hourly mean per (server, sensor), short gaps filled with the last value.

    Hours run from the first to the last measured hour of each series; the
    hour grid is generated per series, so its size follows the time span.
    The last reading before an empty hour is carried by a running ``last``
    over the series' hourly summaries.
    """
    limit_us = parse_duration_us(fill_limit)
    keys = ["server_id", "sensor"]
    hourly = (valid.withColumn("_h", floor_bucket("read_at", US_PER_HOUR))
              .groupBy(*keys, "_h")
              .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("_mean"),
                   F.max_by(F.struct(micros("read_at").alias("t"), F.col("value").alias("v")),
                            "read_at").alias("_lastr")))
    span = hourly.groupBy(*keys).agg(F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))
    hours = span.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("_h"))
    series = hours.join(hourly, [*keys, "_h"], "left")
    w = Window.partitionBy(*keys).orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("_lastr", ignorenulls=True).over(w)
    series = series.withColumn("_prev", prev)
    start_us = F.col("_h") * F.lit(US_PER_HOUR)
    measured = F.col("n").isNotNull()
    fresh = (start_us - F.col("_prev.t")) <= F.lit(limit_us)
    value = F.when(measured, F.col("_mean")).when(fresh, F.col("_prev.v"))
    filled = F.when(measured, F.lit(False)).otherwise(F.coalesce(fresh, F.lit(False)))
    return series.select(*keys, F.timestamp_micros(start_us).alias("hour"),
                         F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                         value.alias("value"), filled.alias("filled"))


def ce_with_latest_temperature(data: FleetData, max_age="6 hours") -> DataFrame:
    """Each corrected error with its server's latest fresh DIMM temperature."""
    reporters = data.raw("sensor_readings").select("server_id").distinct()
    ce = data.ce.join(reporters, "server_id", "left_semi").select(*CE_KEY)
    temps = data.valid_readings("dimm_temp").select("server_id", "read_at",
                                                    F.col("value").alias("temp"))
    out = latest_at_or_before(ce, temps, ["server_id"], "collect_time", "read_at",
                              parse_duration_us(max_age))
    return out.select(*CE_KEY, "temp", "read_at")


def temperature_error_correlation(data: FleetData) -> DataFrame:
    """Pearson correlation of hourly DIMM temperature and hourly error volume."""
    hourly = sensor_hourly_resample(data.valid_readings("dimm_temp")) \
        .filter(F.col("n") > 0).select("server_id", "hour", F.col("value").alias("x"))
    errs = (data.ce.withColumn("hour", F.timestamp_micros(
                floor_bucket("collect_time", US_PER_HOUR) * F.lit(US_PER_HOUR)))
            .groupBy("server_id", "hour").agg(F.sum("error_count").alias("_y")))
    joined = hourly.join(errs, ["server_id", "hour"], "left") \
        .withColumn("y", F.coalesce("_y", F.lit(0)).cast("double"))
    # Pearson's r as covariance over the product of standard deviations;
    # built-in corr divides by zero (an error under ANSI) for flat series.
    stats = (joined.groupBy("server_id")
             .agg(F.count(F.lit(1)).alias("n_hours"), F.covar_pop("x", "y").alias("_cov"),
                  F.stddev_pop("x").alias("_sx"), F.stddev_pop("y").alias("_sy"),
                  F.avg("x").alias("mean_temp"), F.sum("y").cast("long").alias("errors")))
    ok = (F.col("n_hours") >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    r = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    return stats.select("server_id", "n_hours", F.when(ok, r).alias("corr"),
                        "mean_temp", "errors")


# Reference SQL (DuckDB).
_VALID = """
valid AS (
  SELECT server_id, sensor, read_at, max(value) AS value FROM sensor_readings
  GROUP BY ALL HAVING max(value) IS NOT NULL AND NOT isnan(max(value))
                      AND max(value) NOT IN (-999.0, 255.0)
)"""

SENSOR_HOURLY_RESAMPLE_SQL = f"""
WITH {_VALID},
h AS (SELECT server_id, sensor, epoch_us(read_at) // 3600000000 AS hr, count(*) AS n, avg(value) AS v
      FROM valid GROUP BY ALL),
span AS (SELECT server_id, sensor, min(hr) AS lo, max(hr) AS hi FROM h GROUP BY ALL),
grid AS (SELECT server_id, sensor, unnest(range(lo, hi + 1)) AS hr FROM span),
j AS (
  SELECT g.server_id, g.sensor, g.hr, h.n, h.v,
    (SELECT arg_max(value, read_at) FROM valid r WHERE r.server_id = g.server_id AND r.sensor = g.sensor
       AND epoch_us(r.read_at) < g.hr * 3600000000 AND epoch_us(r.read_at) >= g.hr * 3600000000 - 8 * 3600000000) AS last_v
  FROM grid g LEFT JOIN h USING (server_id, sensor, hr)
)
SELECT server_id, sensor, make_timestamptz(hr * 3600000000) AS hour, coalesce(n, 0)::BIGINT AS n,
  CASE WHEN n > 0 THEN v ELSE last_v END AS value,
  CASE WHEN n > 0 THEN false ELSE last_v IS NOT NULL END AS filled
FROM j
"""

CE_WITH_LATEST_TEMPERATURE_SQL = f"""
WITH {CLEAN_CE}, {_VALID},
t AS (SELECT server_id, read_at, value FROM valid WHERE sensor = 'dimm_temp'),
c AS (SELECT * FROM ce WHERE server_id IN (SELECT server_id FROM sensor_readings))
SELECT c.server_id, c.collect_time, c.dimm_slot, c.rank_id, c.bank_id, c.row_addr, c.col_addr,
  c.device_id, c.error_count,
  (SELECT arg_max(value, read_at) FROM t WHERE t.server_id = c.server_id AND t.read_at <= c.collect_time
     AND epoch_us(t.read_at) >= epoch_us(c.collect_time) - 6 * 3600e6) AS temp,
  (SELECT max(read_at) FROM t WHERE t.server_id = c.server_id AND t.read_at <= c.collect_time
     AND epoch_us(t.read_at) >= epoch_us(c.collect_time) - 6 * 3600e6) AS read_at
FROM c
"""

TEMPERATURE_ERROR_CORRELATION_SQL = f"""
WITH {CLEAN_CE}, {_VALID},
x AS (SELECT server_id, epoch_us(read_at) // 3600000000 AS hr, avg(value) AS x FROM valid
      WHERE sensor = 'dimm_temp' GROUP BY ALL),
y AS (SELECT server_id, epoch_us(collect_time) // 3600000000 AS hr, sum(error_count) AS y FROM ce GROUP BY ALL),
j AS (SELECT x.server_id, x.x, coalesce(y.y, 0)::DOUBLE AS y FROM x LEFT JOIN y USING (server_id, hr))
SELECT server_id, count(*)::BIGINT AS n_hours,
  CASE WHEN count(*) >= 3 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS corr,
  avg(x) AS mean_temp, sum(y)::BIGINT AS errors
FROM j GROUP BY server_id
"""
