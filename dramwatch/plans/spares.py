"""How many spare DIMMs each site needs until the next delivery."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dramwatch.functions.timecols import US_PER_DAY, micros, parse_duration_us, ts_literal
from dramwatch.oracle_sql import FAILURES
from dramwatch.plans.features import grid_days
from dramwatch.plans.fleet import DATA_END, FleetData


def poisson_quantile(mean: float, level: float) -> int:
    """The smallest n that a Poisson variable exceeds with a probability of at most 1 - ``level``."""
    if mean <= 0:
        return 0
    n = np.arange(int(mean + 12 * np.sqrt(mean) + 40))
    log = n * np.log(mean) - mean - np.concatenate([[0], np.cumsum(np.log(n[1:]))])
    return int(np.searchsorted(np.cumsum(np.exp(log)), level))


def _quantile(mean: Column, level: float) -> Column:
    @F.arrow_udf("bigint")
    def quantile(means: pa.Array) -> pa.Array:
        return pa.array([poisson_quantile(m, level) for m in means.to_pylist()], pa.int64())

    return quantile(mean)


def plan_spare_stock(data: FleetData, as_of: str = DATA_END, lead: str = "30 days",
                     service_level: float = 0.95, history: str = "90 days") -> DataFrame:
    """Spare DIMMs per site and size that last for ``lead`` with a probability of ``service_level``.

    Each server fails at the rate that its DIMM vendor's servers had in ``history``, as
    far as reported by ``as_of``, and each failure takes one DIMM.
    """
    now, lead_days = micros(ts_literal(as_of)), parse_duration_us(lead) / US_PER_DAY
    start = now - parse_duration_us(history)
    served = F.greatest(F.least(F.coalesce(micros("retired_at"), now), now)
                        - F.greatest(micros("online_at"), start), F.lit(0)) / US_PER_DAY
    failed = (data.failures.filter((micros("failure_time") >= start) & (micros("failure_time") < now)
                                   & (micros("first_reported_at") <= now))
              .groupBy("server_id").agg(F.count(F.lit(1)).alias("_failures")))
    rates = (data.servers.join(failed, "server_id", "left").groupBy(F.col("dimm_vendor").alias("_vendor"))
             .agg(F.coalesce(F.try_divide(F.sum("_failures"), F.sum(served)), F.lit(0.0)).alias("_rate")))
    servers = data.servers.join(grid_days(data.servers, as_of, as_of).select("server_id"), "server_id")
    return (servers.groupBy("site", "dimm_size_gb", "dimm_vendor").agg(F.count(F.lit(1)).alias("_n"))
            .join(rates, F.col("dimm_vendor").eqNullSafe(F.col("_vendor")))
            .groupBy("site", "dimm_size_gb")
            .agg(F.sum("_n").alias("n_servers"), F.sum(F.col("_n") * F.col("_rate") * lead_days).alias("expected_failures"))
            .withColumn("spares", _quantile(F.col("expected_failures"), service_level)))


# Reference SQL (DuckDB).
PLAN_SPARE_STOCK_SQL = f"""
WITH {FAILURES},
span AS (SELECT TIMESTAMPTZ '2025-04-01 00:00:00+00' AS b, TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 90 DAY AS a),
served AS (
  SELECT s.dimm_vendor, greatest(epoch_us(least(coalesce(retired_at, b), b)) - epoch_us(greatest(online_at, a)), 0)
    / 86400e6 AS days,
    (SELECT count(*) FROM failures f WHERE f.server_id = s.server_id AND failure_time >= a AND failure_time < b
     AND first_reported_at <= b) AS failed
  FROM servers s, span
),
rates AS (
  SELECT dimm_vendor, CASE WHEN sum(days) > 0 THEN sum(failed) / sum(days) ELSE 0 END AS rate
  FROM served GROUP BY dimm_vendor
),
planned AS (
  SELECT site, dimm_size_gb, count(*) AS n_servers, sum(30 * rate) AS expected_failures
  FROM servers s JOIN rates r ON s.dimm_vendor IS NOT DISTINCT FROM r.dimm_vendor, span
  WHERE online_at <= b AND (retired_at IS NULL OR retired_at > b) GROUP BY site, dimm_size_gb
)
SELECT *, CASE WHEN expected_failures = 0 THEN 0 ELSE (
  SELECT min(n) FROM (
    SELECT n, sum(exp(n * ln(expected_failures) - expected_failures - lgamma(n + 1))) OVER (ORDER BY n) AS p
    FROM generate_series(0, 100) g(n)) WHERE p >= 0.95) END AS spares
FROM planned
"""
