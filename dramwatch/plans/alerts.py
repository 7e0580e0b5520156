"""Alert selection, suppression and evaluation against real failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dramwatch.functions.timecols import US_PER_DAY, US_PER_HOUR, micros, parse_duration_us
from dramwatch.operators.rangejoin import join_in_window
from dramwatch.operators.topk import top_k
from dramwatch.oracle_sql import CLEAN_CE, FAILURES
from dramwatch.plans.features import GRID_SQL, KEY
from dramwatch.plans.fleet import GRID_END, GRID_START

# Thresholds traced by the threshold sweep (errors in the trailing 24 hours).
SWEEP_THRESHOLDS = [1, 2, 5, 10, 20, 50, 100, 200, 500, 1000]


def _cutoff_ts(day_col: str = "cutoff_day") -> F.Column:
    return F.timestamp_micros(F.col(day_col) * F.lit(US_PER_DAY))


def select_alerts(scores: DataFrame, threshold: float = 10, k: int = 20) -> DataFrame:
    """Per cutoff, the k highest scores at or above threshold (ties: lower server id)."""
    eligible = scores.filter(F.col("score") >= threshold)
    top = top_k(eligible, ["cutoff_day"], [F.col("score").desc(), F.col("server_id").asc()], k,
                salt_cols=["server_id"])
    return top.select(*KEY, "score", F.col("rank").cast("int").alias("rank"))


def _failures_in(failures: DataFrame, start: str, end: str) -> DataFrame:
    return failures.filter((F.col("failure_time") > F.lit(start).cast("timestamp"))
                           & (F.col("failure_time") <= F.lit(end).cast("timestamp")))


def _true_alerts(alerts: DataFrame, failures: DataFrame, h: int) -> DataFrame:
    """Alerts followed by a failure of their server within (cutoff, cutoff + h]."""
    a = alerts.select(*KEY).withColumn("_cutoff", _cutoff_ts())
    pairs = join_in_window(a, failures.select("server_id", "failure_time"), ["server_id"],
                           "_cutoff", "failure_time", 0, h, lower_closed=False,
                           upper_closed=True)
    return pairs.select(*KEY).distinct()


def _alerts_before(failures: DataFrame, alerts: DataFrame, h: int) -> DataFrame:
    """(failure, alert) pairs with the alert's cutoff in [failure - h, failure)."""
    f = failures.select("server_id", "failure_time")
    a = alerts.select("server_id", "cutoff_day", *[c for c in alerts.columns
                                                   if c == "score"]) \
        .withColumn("_cutoff", _cutoff_ts())
    return join_in_window(f, a, ["server_id"], "failure_time", "_cutoff", h, 0,
                          lower_closed=True, upper_closed=False)


def _ratio(num, den):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def _with_rates(df: DataFrame) -> DataFrame:
    p, r = F.col("precision"), F.col("recall")
    return (df.withColumn("precision", _ratio("n_true_alerts", "n_alerts"))
            .withColumn("recall", _ratio("n_detected", "n_failures"))
            .withColumn("f1", F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r))))


def evaluate_alerts(alerts: DataFrame, failures: DataFrame, horizon="7 days",
                    start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """One row: alert precision, failure recall and F1 within the horizon."""
    h = parse_duration_us(horizon)
    n_alerts = alerts.agg(F.count(F.lit(1)).alias("n_alerts"))
    n_true = _true_alerts(alerts, failures, h).agg(F.count(F.lit(1)).alias("n_true_alerts"))
    fw = _failures_in(failures, start, end)
    n_fail = fw.agg(F.count(F.lit(1)).alias("n_failures"))
    n_det = (_alerts_before(fw, alerts, h).select("server_id", "failure_time").distinct()
             .agg(F.count(F.lit(1)).alias("n_detected")))
    one = _one_row(n_alerts, n_true, n_fail, n_det)
    return _with_rates(one).select("n_alerts", "n_true_alerts", "n_failures", "n_detected",
                                   "precision", "recall", "f1")


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row aggregates with distinct columns into one row."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in out.columns])


def alert_lead_times(alerts: DataFrame, failures: DataFrame, horizon="7 days") -> DataFrame:
    """For every failure, the first alert in the horizon before it."""
    h = parse_duration_us(horizon)
    pairs = _alerts_before(failures, alerts, h)
    stats = pairs.groupBy("server_id", "failure_time").agg(
        F.min("_cutoff").alias("first_alert"), F.count(F.lit(1)).alias("n_alerts"))
    out = failures.select("server_id", "failure_time").join(
        stats, ["server_id", "failure_time"], "left")
    lead = (micros("failure_time") - micros("first_alert")) / F.lit(float(US_PER_HOUR))
    return out.select("server_id", "failure_time", "first_alert", lead.alias("lead_hours"),
                      F.coalesce("n_alerts", F.lit(0)).cast("long").alias("n_alerts"))


def _level(score: F.Column, thresholds: list[int]) -> F.Column:
    """Number of thresholds the score reaches (thresholds ascending)."""
    return sum((F.when(score >= F.lit(t), 1).otherwise(0) for t in thresholds), F.lit(0))


def threshold_sweep(scores: DataFrame, failures: DataFrame,
                    thresholds: list[int] = SWEEP_THRESHOLDS, horizon="7 days",
                    start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """Precision, recall and F1 of 'score >= T' alerts for each threshold T.

    Each sample and each failure is reduced to the highest threshold level it
    reaches, so the sweep costs one pass whatever the number of thresholds.
    """
    ts = sorted(thresholds)
    h = parse_duration_us(horizon)
    s = scores.select(*KEY, "score")
    true_keys = _true_alerts(s, failures, h).withColumn("_true", F.lit(1))
    lv = s.join(true_keys, KEY, "left").withColumn("_lv", _level(F.col("score"), ts))
    alerts_by = lv.groupBy("_lv").agg(F.count(F.lit(1)).alias("_a"),
                                      F.count("_true").alias("_t"))
    fw = _failures_in(failures, start, end)
    best = (_alerts_before(fw, s, h).groupBy("server_id", "failure_time")
            .agg(F.max("score").alias("_best")))
    f_lv = (fw.select("server_id", "failure_time").join(best, ["server_id", "failure_time"],
                                                        "left")
            .withColumn("_lv", F.coalesce(_level(F.col("_best"), ts), F.lit(0))))
    fails_by = f_lv.groupBy("_lv").agg(F.count(F.lit(1)).alias("_f"))
    spark = scores.sparkSession
    # Level 0 (below every threshold) carries the samples and failures that
    # no threshold reaches; it counts towards the failure total only.
    table = spark.createDataFrame([(i, t) for i, t in enumerate([None, *ts])],
                                  "_lv int, threshold long")
    levels = (table.join(alerts_by, "_lv", "left").join(fails_by, "_lv", "left")
              .fillna({"_a": 0, "_t": 0, "_f": 0}))
    down = Window.orderBy(F.col("_lv").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = (levels.withColumn("n_alerts", F.sum("_a").over(down).cast("long"))
           .withColumn("n_true_alerts", F.sum("_t").over(down).cast("long"))
           .withColumn("n_detected", F.sum("_f").over(down).cast("long"))
           .withColumn("n_failures", F.sum("_f").over(Window.partitionBy()))
           .filter(F.col("_lv") >= 1))
    out = _with_rates(cum)
    return out.select("threshold", "n_alerts", "n_true_alerts",
                      F.col("n_failures").cast("long").alias("n_failures"), "n_detected",
                      "precision", "recall", "f1")


ALERT_REASONS = ["ce_rate", "mce_ue", "kernel_ue", "sel_ecc"]


def rule_based_alerts(features: DataFrame, min_records_24h: int = 10,
                      suppression="7 days") -> DataFrame:
    """Threshold alerts, at most one per server per suppression period.

    Alerting is sequential per server (an alert starts a quiet period, a
    suppressed sample does not).  Each server's tripped cutoffs -- at most
    one per day in the sample range -- are folded in time order with a
    higher-order ``aggregate``, which keeps the fold inside the JVM.
    """
    sup_days = parse_duration_us(suppression) / US_PER_DAY
    conds = [F.col("records_24h") >= min_records_24h, F.col("mem_ue_7d") >= 1,
             F.col("kernel_ue_7d") >= 1, F.col("sel_ecc_limit_7d") >= 1]
    reason = F.when(conds[0], ALERT_REASONS[0])
    for c, r in zip(conds[1:], ALERT_REASONS[1:]):
        reason = reason.when(c, r)
    tripped = features.withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .select(*KEY, "reason", "records_24h")
    per_server = tripped.groupBy("server_id").agg(
        F.array_sort(F.collect_list("cutoff_day")).alias("_days"))
    start = F.array().cast("array<long>")
    chosen = F.aggregate(
        "_days", start,
        lambda acc, x: F.when((F.size(acc) == 0)
                              | (x - F.element_at(acc, -1) >= F.lit(sup_days)),
                              F.concat(acc, F.array(x))).otherwise(acc))
    alerts = per_server.select("server_id", F.explode(chosen).alias("cutoff_day"))
    return alerts.join(tripped, KEY).select(*KEY, "reason", "records_24h")


# Reference SQL (DuckDB).
_SCORES = f"""
{CLEAN_CE}, {FAILURES}, {GRID_SQL},
scores AS (
  SELECT g.server_id, g.cutoff, coalesce(sum(c.error_count), 0)::BIGINT AS score
  FROM grid g LEFT JOIN ce c ON c.server_id = g.server_id
       AND c.collect_time > g.cutoff - INTERVAL 1 DAY AND c.collect_time <= g.cutoff
  GROUP BY g.server_id, g.cutoff
),
sel AS (
  SELECT * FROM (SELECT server_id, cutoff, score,
                        row_number() OVER (PARTITION BY cutoff ORDER BY score DESC, server_id) AS rank
                 FROM scores WHERE score >= 10) WHERE rank <= 20
)"""

SELECT_ALERTS_SQL = f"""
WITH {_SCORES}
SELECT server_id, cutoff, score, rank::INTEGER AS rank FROM sel
"""

_EVAL = """
  SELECT count(*)::BIGINT AS n_alerts,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM failures f WHERE f.server_id = a.server_id
        AND f.failure_time > a.cutoff AND f.failure_time <= a.cutoff + INTERVAL 7 DAY))::BIGINT AS n_true_alerts,
    (SELECT count(*) FROM failures WHERE failure_time > TIMESTAMPTZ '2025-01-02 00:00:00+00'
        AND failure_time <= TIMESTAMPTZ '2025-04-01 00:00:00+00')::BIGINT AS n_failures,
    (SELECT count(*) FROM failures f WHERE failure_time > TIMESTAMPTZ '2025-01-02 00:00:00+00'
        AND failure_time <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
        AND EXISTS (SELECT 1 FROM {alerts} b WHERE b.server_id = f.server_id
                    AND b.cutoff >= f.failure_time - INTERVAL 7 DAY AND b.cutoff < f.failure_time))::BIGINT AS n_detected
  FROM {alerts} a"""

_RATES = """
SELECT {lead}n_alerts, n_true_alerts, n_failures, n_detected,
  CASE WHEN n_alerts > 0 THEN n_true_alerts / n_alerts END AS precision,
  CASE WHEN n_failures > 0 THEN n_detected / n_failures END AS recall,
  CASE WHEN (CASE WHEN n_alerts > 0 THEN n_true_alerts / n_alerts ELSE 0 END)
          + (CASE WHEN n_failures > 0 THEN n_detected / n_failures ELSE 0 END) > 0
       THEN 2 * (n_true_alerts / n_alerts) * (n_detected / n_failures)
            / ((n_true_alerts / n_alerts) + (n_detected / n_failures)) END AS f1
FROM r"""

EVALUATE_ALERTS_SQL = (f"WITH {_SCORES}, r AS ({_EVAL.format(alerts='sel')})"
                       + _RATES.format(lead=""))

ALERT_LEAD_TIMES_SQL = f"""
WITH {_SCORES}
SELECT f.server_id, f.failure_time, min(a.cutoff) AS first_alert,
  (epoch_us(f.failure_time) - epoch_us(min(a.cutoff))) / 3600e6 AS lead_hours,
  count(a.cutoff)::BIGINT AS n_alerts
FROM failures f LEFT JOIN sel a ON a.server_id = f.server_id
  AND a.cutoff >= f.failure_time - INTERVAL 7 DAY AND a.cutoff < f.failure_time
GROUP BY f.server_id, f.failure_time
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {_SCORES},
th AS (SELECT unnest([1, 2, 5, 10, 20, 50, 100, 200, 500, 1000])::BIGINT AS threshold),
r AS (
  SELECT th.threshold,
    (SELECT count(*) FROM scores s WHERE s.score >= th.threshold)::BIGINT AS n_alerts,
    (SELECT count(*) FROM scores s WHERE s.score >= th.threshold AND EXISTS (
        SELECT 1 FROM failures f WHERE f.server_id = s.server_id AND f.failure_time > s.cutoff
          AND f.failure_time <= s.cutoff + INTERVAL 7 DAY))::BIGINT AS n_true_alerts,
    (SELECT count(*) FROM failures WHERE failure_time > TIMESTAMPTZ '2025-01-02 00:00:00+00'
        AND failure_time <= TIMESTAMPTZ '2025-04-01 00:00:00+00')::BIGINT AS n_failures,
    (SELECT count(*) FROM failures f WHERE failure_time > TIMESTAMPTZ '2025-01-02 00:00:00+00'
        AND failure_time <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
        AND EXISTS (SELECT 1 FROM scores b WHERE b.server_id = f.server_id AND b.score >= th.threshold
                    AND b.cutoff >= f.failure_time - INTERVAL 7 DAY AND b.cutoff < f.failure_time))::BIGINT AS n_detected
  FROM th
)""" + _RATES.format(lead="threshold, ")
