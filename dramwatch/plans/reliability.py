"""Reliability analyses around failures and uncorrected errors.

Corrected errors in windows around anchor events (failures, uncorrected machine
checks) are counted from running totals (``operators.windowtotals``), so that no
anchor is paired with the raw rows of a storm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dramwatch.functions.timecols import (
    US_PER_DAY, US_PER_HOUR, floor_div, hours_between, micros, parse_duration_us, ts_literal)
from dramwatch.operators.survival import kaplan_meier
from dramwatch.operators.windowtotals import totals_before, window_totals
from dramwatch.oracle_sql import CLEAN_CE, CLEAN_MCE, FAILURES
from dramwatch.plans.fleet import DATA_END, FleetData


def first_events(data: FleetData) -> DataFrame:
    """Per server: first CE, first uncorrected memory error, first failure."""
    ce = data.ce.groupBy("server_id").agg(F.min("collect_time").alias("first_ce"))
    ue = data.memory_ue.groupBy("server_id").agg(F.min("collect_time").alias("first_ue"))
    fl = data.failures.groupBy("server_id").agg(F.min("failure_time").alias("first_failure"))
    return (data.servers.select("server_id", "online_at", "retired_at")
            .join(ce, "server_id", "left").join(ue, "server_id", "left")
            .join(fl, "server_id", "left"))


def time_to_first_error(data: FleetData) -> DataFrame:
    """Hours from going into service to the first CE, UE and failure."""
    f = first_events(data)
    return f.select("server_id", "online_at", "first_ce", "first_ue", "first_failure",
                    hours_between("first_ce", "online_at").alias("hours_to_ce"),
                    hours_between("first_ue", "online_at").alias("hours_to_ue"),
                    hours_between("first_failure", "online_at").alias("hours_to_failure"))


def survival_after_first_ue(data: FleetData, end: str = DATA_END) -> DataFrame:
    """Kaplan-Meier curve of days from the first uncorrected memory error to failure."""
    f = first_events(data).filter(F.col("first_ue").isNotNull())
    censor = F.least(F.coalesce("retired_at", ts_literal(end)), ts_literal(end))
    f = f.withColumn("_censor", censor)
    fails = data.failures.select("server_id", "failure_time")
    nxt = (f.select("server_id", "first_ue", "_censor").join(fails, "server_id")
           .filter((F.col("failure_time") >= F.col("first_ue"))
                   & (F.col("failure_time") < F.col("_censor")))
           .groupBy("server_id").agg(F.min("failure_time").alias("_event_time")))
    subj = f.join(nxt, "server_id", "left")
    stop = F.coalesce("_event_time", "_censor")
    days = F.floor((micros(stop) - micros("first_ue")) / F.lit(float(US_PER_DAY)))
    subj = subj.select(days.cast("int").alias("days"),
                       F.col("_event_time").isNotNull().alias("event"))
    return kaplan_meier(subj, "days", "event")


def _ce_events(data: FleetData, *columns: str) -> DataFrame:
    """Corrected-error rows as window events: one record and its errors at ``t``."""
    return data.ce.select("server_id", micros("collect_time").alias("t"), *columns,
                          F.lit(1).alias("records"), F.col("error_count").alias("errors"))


def failing_dimm_localization(data: FleetData, lookback="7 days") -> DataFrame:
    """The DIMM most likely at fault for each failure, checked against the ticket."""
    t = micros("failure_time")
    f = data.failures.select("server_id", "failure_time", F.col("dimm_slot").alias("ticket_slot"))
    rows = _ce_events(data, "dimm_slot")
    windows = f.join(rows.select("server_id", "dimm_slot").distinct(), "server_id").select(
        "server_id", "dimm_slot", "failure_time",
        (t - F.lit(parse_duration_us(lookback))).alias("start"), t.alias("end"))
    per_slot = window_totals(windows, rows, ["server_id", "dimm_slot"], ["records"]) \
        .filter(F.col("records") > 0)
    best = (per_slot.groupBy("server_id", "failure_time")
            .agg(F.max(F.struct("records", (-F.col("dimm_slot")).alias("_neg"))).alias("_b"),
                 F.sum("records").alias("_total")))
    out = f.join(best, ["server_id", "failure_time"], "left")
    suspect = (-F.col("_b._neg")).cast("int")
    return out.select("server_id", "failure_time", "ticket_slot", suspect.alias("suspect_slot"),
                      (F.col("_b.records") / F.col("_total")).alias("suspect_share"),
                      F.when(suspect.isNotNull() & F.col("ticket_slot").isNotNull(),
                             suspect == F.col("ticket_slot")).alias("hit"))


def repair_effect(data: FleetData, window="7 days", end: str = DATA_END) -> DataFrame:
    """Errors in the window before and after each failure."""
    w, t = F.lit(parse_duration_us(window)), micros("failure_time")
    f = data.failures.select("server_id", "failure_time")
    # Before is [t - w, t) and after (t, t + w], in whole microseconds.
    windows = f.withColumn("_w", F.explode(F.array(
        F.struct(F.lit(False).alias("after"), (t - w).alias("start"), t.alias("end")),
        F.struct(F.lit(True).alias("after"), (t + 1).alias("start"), (t + w + 1).alias("end"))))) \
        .select("server_id", "failure_time", "_w.*")
    sums = (window_totals(windows, _ce_events(data), ["server_id"], ["errors"])
            .groupBy("server_id", "failure_time")
            .agg(F.sum(F.when(~F.col("after"), F.col("errors"))).alias("_before"),
                 F.sum(F.when(F.col("after"), F.col("errors"))).alias("_after")))
    out = f.join(sums, ["server_id", "failure_time"], "left")
    before = F.coalesce("_before", F.lit(0)).cast("long")
    after = F.coalesce("_after", F.lit(0)).cast("long")
    return out.select("server_id", "failure_time", before.alias("errors_before"),
                      after.alias("errors_after"),
                      F.when(before > 0, after / before).alias("ratio"),
                      (t + w <= micros(ts_literal(end))).alias("complete_after"))


CELL = ["dimm_slot", "rank_id", "bank_id", "row_addr", "col_addr"]


def _active_cells(data: FleetData, window_us: int) -> DataFrame:
    """Changes in each server's number of cells that erred within the window before ``t``.

    A cell's errors are first reduced to their first and last time in each hour, to which
    a storm on a few cells collapses.
    """
    hourly = (_ce_events(data, *CELL).withColumn("_h", floor_div(F.col("t"), US_PER_HOUR))
              .groupBy("server_id", *CELL, "_h")
              .agg(F.min("t").alias("_first"), F.max("t").alias("_last")))
    order = Window.partitionBy("server_id", *CELL).orderBy("_h")
    until = F.col("_last") + F.lit(window_us)
    steps = hourly.select("server_id", F.array(
        F.when(F.coalesce(F.col("_first") > F.lag(until).over(order), F.lit(True)),
               F.struct(F.col("_first").alias("t"), F.lit(1).alias("cells_72h"))),
        F.when(F.coalesce(F.lead("_first").over(order) > until, F.lit(True)),
               F.struct(until.alias("t"), F.lit(-1).alias("cells_72h")))).alias("_steps"))
    return steps.select("server_id", F.explode("_steps").alias("_step")).filter("_step IS NOT NULL") \
        .select("server_id", "_step.*")


def ue_precursor_counts(data: FleetData) -> DataFrame:
    """Corrected errors in the 24 and 72 hours before each uncorrected memory error.

    A storming server can log many uncorrected errors and huge numbers of
    corrected ones, so none are paired.  Records and errors are differences of
    running totals, and so are distinct cells: each adds one when it starts to
    err and takes it back when it has been quiet for 72 hours.
    """
    ue = data.memory_ue.select("record_id", "server_id",
                               F.col("collect_time").alias("ue_time"), "error_code")
    anchors = ue.select("server_id", micros("ue_time").alias("end")).distinct()
    hours = F.explode(F.array(F.lit(24), F.lit(72)))
    windows = (anchors.withColumn("hours", hours)
               .withColumn("start", F.col("end") - F.col("hours") * F.lit(US_PER_HOUR)))
    totals = (window_totals(windows, _ce_events(data), ["server_id"], ["records", "errors"])
              .groupBy("server_id", "end")
              .agg(*[F.sum(F.when(F.col("hours") == h, F.col(m))).alias(f"{m}_{h}h")
                     for h in (24, 72) for m in ("records", "errors")]))
    cells = totals_before(_active_cells(data, 72 * US_PER_HOUR), anchors.withColumnRenamed("end", "t"),
                          ["server_id"], ["cells_72h"]).withColumnRenamed("t", "end")
    cols = ["records_24h", "errors_24h", "records_72h", "errors_72h", "cells_72h"]
    at = ["server_id", "end"]
    return (ue.withColumn("end", micros("ue_time")).join(totals, at, "left").join(cells, at, "left")
            .fillna({c: 0 for c in cols})
            .select("record_id", "server_id", F.col("ue_time").alias("collect_time"),
                    "error_code", *[F.col(c).cast("long").alias(c) for c in cols]))


def server_health_snapshot(data: FleetData, as_of: str = DATA_END) -> DataFrame:
    """Health of every server as known at ``as_of``."""
    t = ts_literal(as_of)
    ce = data.ce.filter((F.col("ingested_at") <= t) & (F.col("collect_time") <= t))
    seven = micros("collect_time") > micros(t) - F.lit(7 * US_PER_DAY)
    ce_s = ce.groupBy("server_id").agg(
        F.max("collect_time").alias("last_ce"),
        F.sum(F.when(seven, F.col("error_count"))).alias("_ce7"))
    ue = data.memory_ue.filter((F.col("ingested_at") <= t) & (F.col("collect_time") <= t)) \
        .groupBy("server_id").agg(F.max("collect_time").alias("last_ue"))
    tickets = data.raw("repair_tickets").filter((F.col("reported_at") <= t)
                                                & (F.col("failure_time") <= t))
    tk = tickets.groupBy("server_id").agg(
        F.count_if(F.col("status") == "open").alias("_open"),
        F.max(F.struct("reported_at", "ticket_id", "status")).alias("_last"))
    srv = data.servers.filter(F.col("online_at") <= t).select("server_id")
    out = srv.join(ce_s, "server_id", "left").join(ue, "server_id", "left") \
        .join(tk, "server_id", "left")
    return out.select("server_id", "last_ce",
                      F.coalesce("_ce7", F.lit(0)).cast("long").alias("ce_errors_7d"),
                      "last_ue", F.coalesce("_open", F.lit(0)).cast("long").alias("open_tickets"),
                      F.col("_last.status").alias("last_ticket_status"))


# Reference SQL (DuckDB).
_UE = "ue AS (SELECT * FROM mce WHERE unit = 'memory' AND severity <> 'corrected')"

TIME_TO_FIRST_ERROR_SQL = f"""
WITH {CLEAN_CE}, {CLEAN_MCE}, {FAILURES}, {_UE},
f AS (
  SELECT s.server_id, s.online_at,
    (SELECT min(collect_time) FROM ce WHERE ce.server_id = s.server_id) AS first_ce,
    (SELECT min(collect_time) FROM ue WHERE ue.server_id = s.server_id) AS first_ue,
    (SELECT min(failure_time) FROM failures f WHERE f.server_id = s.server_id) AS first_failure
  FROM servers s
)
SELECT server_id, online_at, first_ce, first_ue, first_failure,
  (epoch_us(first_ce) - epoch_us(online_at)) / 3600e6 AS hours_to_ce,
  (epoch_us(first_ue) - epoch_us(online_at)) / 3600e6 AS hours_to_ue,
  (epoch_us(first_failure) - epoch_us(online_at)) / 3600e6 AS hours_to_failure
FROM f
"""

SURVIVAL_AFTER_FIRST_UE_SQL = f"""
WITH {CLEAN_MCE}, {FAILURES}, {_UE},
subj AS (
  SELECT s.server_id, u.first_ue,
    least(coalesce(s.retired_at, TIMESTAMPTZ '2025-04-01 00:00:00+00'), TIMESTAMPTZ '2025-04-01 00:00:00+00') AS censor
  FROM servers s JOIN (SELECT server_id, min(collect_time) AS first_ue FROM ue GROUP BY ALL) u USING (server_id)
),
ev AS (
  SELECT s.*, (SELECT min(failure_time) FROM failures f WHERE f.server_id = s.server_id
               AND f.failure_time >= s.first_ue AND f.failure_time < s.censor) AS event_time
  FROM subj s
),
d AS (
  SELECT floor((epoch_us(coalesce(event_time, censor)) - epoch_us(first_ue)) / 86400e6)::INTEGER AS days,
         event_time IS NOT NULL AS event FROM ev
),
g AS (SELECT days, count(*) FILTER (WHERE event) AS events, count(*) FILTER (WHERE NOT event) AS censored
      FROM d GROUP BY days),
r AS (SELECT *, sum(events + censored) OVER (ORDER BY days DESC) AS at_risk FROM g)
SELECT days, at_risk::BIGINT AS at_risk, events::BIGINT AS events, censored::BIGINT AS censored,
  exp(sum(ln(1.0 - events / at_risk)) OVER (ORDER BY days)) AS survival
FROM r
"""

FAILING_DIMM_LOCALIZATION_SQL = f"""
WITH {CLEAN_CE}, {FAILURES},
c AS (SELECT f.server_id, f.failure_time, ce.dimm_slot, count(*) AS r
      FROM failures f JOIN ce ON ce.server_id = f.server_id
       AND ce.collect_time >= f.failure_time - INTERVAL 7 DAY AND ce.collect_time < f.failure_time
      GROUP BY ALL),
b AS (SELECT server_id, failure_time, arg_max(dimm_slot, (r, -dimm_slot)) AS suspect_slot,
             max(r) / sum(r) AS suspect_share FROM c GROUP BY ALL)
SELECT f.server_id, f.failure_time, f.dimm_slot AS ticket_slot, b.suspect_slot, b.suspect_share,
  CASE WHEN b.suspect_slot IS NOT NULL AND f.dimm_slot IS NOT NULL THEN b.suspect_slot = f.dimm_slot END AS hit
FROM failures f LEFT JOIN b USING (server_id, failure_time)
"""

REPAIR_EFFECT_SQL = f"""
WITH {CLEAN_CE}, {FAILURES},
s AS (SELECT f.server_id, f.failure_time,
        coalesce(sum(ce.error_count) FILTER (WHERE ce.collect_time >= f.failure_time - INTERVAL 7 DAY
                                             AND ce.collect_time < f.failure_time), 0)::BIGINT AS eb,
        coalesce(sum(ce.error_count) FILTER (WHERE ce.collect_time > f.failure_time
                                             AND ce.collect_time <= f.failure_time + INTERVAL 7 DAY), 0)::BIGINT AS ea
      FROM failures f LEFT JOIN ce ON ce.server_id = f.server_id GROUP BY ALL)
SELECT server_id, failure_time, eb AS errors_before, ea AS errors_after,
  CASE WHEN eb > 0 THEN ea / eb END AS ratio,
  failure_time + INTERVAL 7 DAY <= TIMESTAMPTZ '2025-04-01 00:00:00+00' AS complete_after
FROM s
"""

UE_PRECURSOR_COUNTS_SQL = f"""
WITH {CLEAN_CE}, {CLEAN_MCE}, {_UE},
p AS (
  SELECT u.record_id, u.server_id, u.collect_time, u.error_code,
    count(c.collect_time) FILTER (WHERE c.collect_time >= u.collect_time - INTERVAL 24 HOUR)::BIGINT AS records_24h,
    coalesce(sum(c.error_count) FILTER (WHERE c.collect_time >= u.collect_time - INTERVAL 24 HOUR), 0)::BIGINT AS errors_24h,
    count(c.collect_time)::BIGINT AS records_72h,
    coalesce(sum(c.error_count), 0)::BIGINT AS errors_72h,
    count(DISTINCT CASE WHEN c.collect_time IS NOT NULL THEN (c.dimm_slot, c.rank_id, c.bank_id, c.row_addr, c.col_addr)::VARCHAR END)::BIGINT AS cells_72h
  FROM ue u LEFT JOIN ce c ON c.server_id = u.server_id AND c.collect_time >= u.collect_time - INTERVAL 72 HOUR
       AND c.collect_time < u.collect_time
  GROUP BY ALL
)
SELECT * FROM p
"""

SERVER_HEALTH_SNAPSHOT_SQL = f"""
WITH {CLEAN_CE}, {CLEAN_MCE}, {_UE},
t AS (SELECT * FROM repair_tickets WHERE reported_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
        AND failure_time <= TIMESTAMPTZ '2025-04-01 00:00:00+00')
SELECT s.server_id,
  (SELECT max(collect_time) FROM ce WHERE ce.server_id = s.server_id
     AND ingested_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00' AND collect_time <= TIMESTAMPTZ '2025-04-01 00:00:00+00') AS last_ce,
  coalesce((SELECT sum(error_count) FROM ce WHERE ce.server_id = s.server_id
     AND ingested_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00' AND collect_time <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
     AND collect_time > TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 7 DAY), 0)::BIGINT AS ce_errors_7d,
  (SELECT max(collect_time) FROM ue WHERE ue.server_id = s.server_id
     AND ingested_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00' AND collect_time <= TIMESTAMPTZ '2025-04-01 00:00:00+00') AS last_ue,
  (SELECT count(*) FROM t WHERE t.server_id = s.server_id AND t.status = 'open')::BIGINT AS open_tickets,
  (SELECT arg_max(status, (reported_at, ticket_id)) FROM t WHERE t.server_id = s.server_id) AS last_ticket_status
FROM servers s WHERE s.online_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
"""
