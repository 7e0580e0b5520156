"""Fleet reports: cohorts, profiles, catalog gaps, collector health.

These are grouped aggregations over the cleaned sources.  Distinct counts
are taken over already reduced tables (one row per server or per cell)
wherever possible, so Spark's distinct-aggregate expansion never copies raw
log rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramwatch.functions import mce_status as S
from dramwatch.functions.keys import clean_category, clean_hostname, clean_serial, is_clock_reset
from dramwatch.functions.templates import mask_message
from dramwatch.functions.timecols import (
    US_PER_DAY, US_PER_HOUR, floor_bucket, micros, seconds_between, hours_between)
from dramwatch.operators.numbering import sequence_numbers
from dramwatch.oracle_sql import CLEAN_CE, CLEAN_MCE, FAILURES, LOGGED_MCE, TRIM
from dramwatch.operators.quantiles import nearest_rank_percentiles
from dramwatch.operators.topk import top_k
from dramwatch.plans.features import GRID_SQL, day_index
from dramwatch.plans.fleet import FleetData
from dramwatch.sources.ingest import first_copy_per, logged_mce


def _flag(df: DataFrame, name: str) -> DataFrame:
    return df.select("server_id").distinct().withColumn(name, F.lit(1))


def server_flags(data: FleetData) -> DataFrame:
    """Per server: any CE row, any uncorrected memory error, any failure."""
    return (data.servers.select("server_id", "site", "manufacturer", "dimm_vendor")
            .join(_flag(data.ce, "_ce"), "server_id", "left")
            .join(_flag(data.memory_ue, "_ue"), "server_id", "left")
            .join(_flag(data.failures, "_fail"), "server_id", "left"))


def fleet_error_rates(data: FleetData) -> DataFrame:
    """Shares of servers with CE, UE and failures by site > manufacturer > vendor."""
    flags = server_flags(data)
    rolled = (flags.rollup("site", "manufacturer", "dimm_vendor")
              .agg(F.count(F.lit(1)).alias("servers"),
                   F.count("_ce").alias("ce_servers"),
                   F.count("_ue").alias("ue_servers"),
                   F.count("_fail").alias("failed_servers"),
                   F.grouping_id().alias("_gid")))
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.select(
        level.alias("level"), "site", "manufacturer", "dimm_vendor", "servers", "ce_servers",
        "ue_servers", "failed_servers",
        (F.col("ce_servers") / F.col("servers")).alias("ce_share"),
        (F.col("ue_servers") / F.col("servers")).alias("ue_share"),
        (F.col("failed_servers") / F.col("servers")).alias("failure_share"))


def error_cube_by_cohort(data: FleetData) -> DataFrame:
    """Errors and failures per hundred servers over every platform/vendor/size subset."""
    errors = data.ce.groupBy("server_id").agg(F.sum("error_count").alias("_errors"))
    fails = data.failures.groupBy("server_id").agg(F.count(F.lit(1)).alias("_failures"))
    per_server = (data.servers.select("server_id", "platform", "dimm_vendor", "dimm_size_gb")
                  .join(errors, "server_id", "left").join(fails, "server_id", "left"))
    cube = (per_server.cube("platform", "dimm_vendor", "dimm_size_gb")
            .agg(F.grouping_id().cast("int").alias("grouping_mask"),
                 F.count(F.lit(1)).alias("servers"),
                 F.coalesce(F.sum("_errors"), F.lit(0)).cast("long").alias("errors"),
                 F.coalesce(F.sum("_failures"), F.lit(0)).cast("long").alias("failures")))
    return cube.select("grouping_mask", "platform", "dimm_vendor", "dimm_size_gb", "servers",
                       "errors", "failures",
                       (F.lit(100.0) * F.col("errors") / F.col("servers")).alias("errors_per_100"),
                       (F.lit(100.0) * F.col("failures") / F.col("servers"))
                       .alias("failures_per_100"))


# Calendar months reported by the cohort failure-rate job (UTC).
COHORT_MONTHS = ["2025-01-01", "2025-02-01", "2025-03-01", "2025-04-01"]


def failure_rate_by_cohort(data: FleetData, months: list[str] = COHORT_MONTHS) -> DataFrame:
    """Memory failures per thousand server-months by vendor and manufacturer."""
    bounds = F.array(*[F.struct(F.lit(a).cast("timestamp").alias("start"),
                                F.lit(b).cast("timestamp").alias("end"))
                       for a, b in zip(months[:-1], months[1:])])
    srv = data.servers.select("server_id", "dimm_vendor", "manufacturer", "online_at",
                              "retired_at")
    m = srv.withColumn("_m", F.explode(bounds))
    start = F.greatest("online_at", "_m.start")
    end = F.least(F.coalesce("retired_at", "_m.end"), F.col("_m.end"))
    days = F.greatest(F.lit(0.0), (micros(end) - micros(start)) / F.lit(float(US_PER_DAY)))
    exposure = m.select(F.to_date("_m.start").alias("month"), "dimm_vendor", "manufacturer",
                        (days / F.lit(30.0)).alias("server_months"),
                        F.lit(0).alias("failures"))
    first, last = months[0], months[-1]
    fails = (data.failures
             .filter((F.col("failure_time") >= F.lit(first).cast("timestamp"))
                     & (F.col("failure_time") < F.lit(last).cast("timestamp")))
             .join(srv.select("server_id", "dimm_vendor", "manufacturer"), "server_id")
             .select(F.to_date(F.date_trunc("month", "failure_time")).alias("month"),
                     "dimm_vendor", "manufacturer", F.lit(0.0).alias("server_months"),
                     F.lit(1).alias("failures")))
    groups = (exposure.unionByName(fails)
              .groupBy("month", "dimm_vendor", "manufacturer")
              .agg(F.sum("server_months").alias("server_months"),
                   F.sum("failures").cast("long").alias("failures"))
              .filter((F.col("server_months") > 0) | (F.col("failures") > 0)))
    rate = F.when(F.col("server_months") > 0,
                  F.lit(1000.0) * F.col("failures") / F.col("server_months"))
    return groups.withColumn("rate_per_1000", rate)


# Hardware units of the error-code catalog, in report order.
UNITS = ["memory", "cache", "interconnect", "io", "power", "internal"]


def hourly_error_profile(data: FleetData) -> DataFrame:
    """Machine-check records by UTC hour of day and catalog unit; all 24 hours."""
    unit = F.col("unit")
    counts = (data.mce.withColumn("hour", F.hour("collect_time"))
              .groupBy("hour")
              .agg(*[F.count_if(unit == u).alias(u) for u in UNITS],
                   F.count_if(F.col("severity").isNull()).alias("unknown"),
                   F.count(F.lit(1)).alias("total")))
    hours = data.spark.range(24).select(F.col("id").cast("int").alias("hour"))
    cols = [*UNITS, "unknown", "total"]
    return hours.join(counts, "hour", "left").fillna({c: 0 for c in cols}) \
        .select("hour", *[F.col(c).cast("long").alias(c) for c in cols])


def daily_fleet_summary(data: FleetData, grid: DataFrame) -> DataFrame:
    """One line per cutoff: in service, servers with errors, failures, error volume."""
    in_service = grid.groupBy("cutoff_day").agg(F.count(F.lit(1)).alias("in_service"))
    ce = (data.ce.withColumn("cutoff_day", day_index("collect_time"))
          .groupBy("cutoff_day", "server_id").agg(F.sum("error_count").alias("_e"))
          .groupBy("cutoff_day").agg(F.count(F.lit(1)).alias("ce_servers"),
                                     F.sum("_e").alias("ce_errors")))
    ue = (data.memory_ue.select(day_index("collect_time").alias("cutoff_day"), "server_id")
          .distinct().groupBy("cutoff_day").agg(F.count(F.lit(1)).alias("ue_servers")))
    fails = (data.failures.select(day_index("failure_time").alias("cutoff_day"))
             .groupBy("cutoff_day").agg(F.count(F.lit(1)).alias("failures")))
    cols = ["ce_servers", "ce_errors", "ue_servers", "failures"]
    out = (in_service.join(ce, "cutoff_day", "left").join(ue, "cutoff_day", "left")
           .join(fails, "cutoff_day", "left").fillna({c: 0 for c in cols}))
    return out.select(F.timestamp_micros(F.col("cutoff_day") * F.lit(US_PER_DAY)).alias("cutoff"),
                      F.col("in_service").cast("long").alias("in_service"),
                      *[F.col(c).cast("long").alias(c) for c in cols])


def top_noisy_servers(data: FleetData, k: int = 10) -> DataFrame:
    """Per UTC day, the k servers with the most corrected errors."""
    per = (data.ce.groupBy("event_date", "server_id")
           .agg(F.sum("error_count").cast("long").alias("errors"),
                F.count(F.lit(1)).alias("records")))
    totals = per.groupBy("event_date").agg(F.sum("errors").alias("_day_errors"))
    top = top_k(per, ["event_date"], [F.col("errors").desc(), F.col("server_id").asc()], k,
                salt_cols=["server_id"])
    return (top.join(totals, "event_date")
            .select("event_date", F.col("rank").cast("int").alias("rank"), "server_id",
                    "errors", "records",
                    (F.col("errors") / F.col("_day_errors")).alias("share")))


def first_record_copies(data: FleetData) -> DataFrame:
    """Raw machine-check records, one per record_id (earliest arrival), unfiltered."""
    return first_copy_per(data.raw("mce_records"), "record_id", "ingested_at")


def unknown_error_codes(data: FleetData) -> DataFrame:
    """Error codes missing from the catalog, how often and where they occur."""
    catalog = F.broadcast(data.error_codes.select(F.col("code").alias("error_code")))
    unknown = first_record_copies(data).join(catalog, "error_code", "left_anti")
    return (unknown.withColumn("_serial", clean_serial("serial_number"))
            .groupBy("error_code")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct("_serial").alias("servers"),
                 F.min("collect_time").alias("first_seen"),
                 F.max("collect_time").alias("last_seen"),
                 F.array_sort(F.collect_set("mca_bank")).alias("banks")))


def decode_mce_status(data: FleetData) -> DataFrame:
    """Flag bits and code fields of every record's status register."""
    recs = first_record_copies(data)
    st = F.col("status_raw")
    flags = [S.status_bit(st, bit).alias(name) for name, bit in S.STATUS_FLAGS.items()]
    return recs.select("record_id", "status_raw", S.is_well_formed(st).alias("well_formed"),
                       *flags, S.mca_error_code(st).alias("mca_error_code"),
                       S.model_code(st).alias("model_code"))


def kernel_message_templates(data: FleetData) -> DataFrame:
    """Message templates of raw kernel lines and how often each occurs."""
    lines = data.raw("kernel_lines")
    return (lines.withColumn("template", mask_message(F.col("message")))
            .withColumn("_host", clean_hostname("hostname"))
            .groupBy("template")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("_host").alias("n_hosts"),
                 F.min("logged_at").alias("first_seen"), F.max("logged_at").alias("last_seen"),
                 F.max("priority").alias("max_priority")))


def duplicate_ticket_groups(data: FleetData) -> DataFrame:
    """Failures reported by more than one ticket, with the ticket to keep."""
    t = data.raw("repair_tickets")
    return (t.groupBy("server_id", "failure_time")
            .agg(F.count(F.lit(1)).alias("n_tickets"),
                 F.array_sort(F.collect_list("ticket_id")).alias("ticket_ids"),
                 F.array_sort(F.collect_set(clean_category("category"))).alias("categories"),
                 F.min(F.struct("reported_at", "ticket_id")).alias("_first"),
                 F.min("reported_at").alias("_lo"), F.max("reported_at").alias("_hi"))
            .filter(F.col("n_tickets") >= 2)
            .select("server_id", "failure_time", "n_tickets", "ticket_ids", "categories",
                    F.col("_first.ticket_id").alias("keep_ticket_id"),
                    hours_between("_hi", "_lo").alias("span_hours")))


def _source_events(data: FleetData) -> dict[str, DataFrame]:
    """Raw rows of each log source as (server key columns, event time), copies included."""
    return {
        "ce_addresses": data.raw("ce_addresses").select(
            clean_serial("serial_number").alias("_serial"),
            F.col("collect_time").alias("event_time")),
        "mce_records": data.raw("mce_records").select(
            clean_serial("serial_number").alias("_serial"),
            F.col("collect_time").alias("event_time")),
        "kernel_lines": data.raw("kernel_lines").select(
            clean_hostname("hostname").alias("_host"), F.col("logged_at").alias("event_time")),
        "sel_records": data.raw("sel_records").select(
            "server_id", F.col("received_at").alias("event_time")),
    }


def retired_server_activity(data: FleetData) -> DataFrame:
    """Retired servers that keep sending logs, per source."""
    retired = data.servers.filter(F.col("retired_at").isNotNull()) \
        .select("server_id", "serial_number", "hostname", "retired_at")
    parts = []
    for source, rows in _source_events(data).items():
        if "_serial" in rows.columns:
            keyed = rows.join(retired.withColumnRenamed("serial_number", "_serial"), "_serial")
        elif "_host" in rows.columns:
            keyed = rows.join(retired.withColumnRenamed("hostname", "_host"), "_host")
        else:
            keyed = rows.join(retired, "server_id")
        parts.append(keyed.filter(~is_clock_reset("event_time")
                                  & (F.col("event_time") > F.col("retired_at")))
                     .select("server_id", F.lit(source).alias("source"), "retired_at",
                             "event_time"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (union.groupBy("server_id", "source", "retired_at")
            .agg(F.count(F.lit(1)).alias("rows_after"),
                 F.min("event_time").alias("first_after"),
                 F.max("event_time").alias("last_after"))
            .select("server_id", "source", "retired_at", "rows_after", "first_after",
                    "last_after"))


def resolve_server_keys(data: FleetData) -> DataFrame:
    """Every raw server identifier of each source, mapped to inventory or not."""
    def keys(name, col, kind):
        df = data.raw(name)
        raw = F.col(col).cast("string")
        return (df.groupBy(raw.alias("raw_key")).agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(name).alias("source"), "raw_key", F.lit(kind).alias("_kind"),
                        "n_rows"))
    sources = [keys("ce_addresses", "serial_number", "serial"),
               keys("mce_records", "serial_number", "serial"),
               keys("repair_tickets", "serial_number", "serial"),
               keys("kernel_lines", "hostname", "host"),
               keys("sel_records", "server_id", "id"),
               keys("sensor_readings", "server_id", "id")]
    raw = sources[0]
    for s in sources[1:]:
        raw = raw.unionByName(s)
    match_key = (F.when(F.col("_kind") == "serial", clean_serial("raw_key"))
                 .when(F.col("_kind") == "host", clean_hostname("raw_key"))
                 .otherwise(F.col("raw_key")))
    srv = data.servers
    lookup = (srv.select(F.lit("serial").alias("_kind"), F.col("serial_number").alias("_mk"),
                         "server_id")
              .unionByName(srv.select(F.lit("host").alias("_kind"),
                                      F.col("hostname").alias("_mk"), "server_id"))
              .unionByName(srv.select(F.lit("id").alias("_kind"),
                                      F.col("server_id").cast("string").alias("_mk"),
                                      "server_id")))
    return (raw.withColumn("_mk", match_key)
            .join(lookup, ["_kind", "_mk"], "left")
            .select("source", "raw_key", "server_id", "n_rows"))


_LATE_US = US_PER_HOUR


def _quality(name: str, df: DataFrame, event_col: str, matched: DataFrame) -> DataFrame:
    per_row = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
               .join(matched, "_mk", "left"))
    late = (micros("ingested_at") - micros(event_col)) > F.lit(_LATE_US)
    c = F.col("_c")
    return (per_row.groupBy(F.to_date("ingested_at").alias("arrival_date"))
            .agg(F.sum(c).alias("n_rows"), (F.sum(c) - F.count(F.lit(1))).alias("n_copies"),
                 F.sum(F.when(late, c).otherwise(0)).alias("n_late"),
                 F.sum(F.when(is_clock_reset(event_col), c).otherwise(0)).alias("n_clock_reset"),
                 F.sum(F.when(F.col("_known").isNull(), c).otherwise(0)).alias("n_unmatched"))
            .select(F.lit(name).alias("source"), "arrival_date",
                    *[F.col(x).cast("long").alias(x)
                      for x in ["n_rows", "n_copies", "n_late", "n_clock_reset",
                                "n_unmatched"]]))


def data_quality_report(data: FleetData) -> DataFrame:
    """Daily per-source counts of rows, copies, late rows, clock resets, unmatched keys."""
    srv = data.servers
    by_serial = srv.select(F.col("serial_number").alias("_mk"), F.lit(True).alias("_known"))
    by_host = srv.select(F.col("hostname").alias("_mk"), F.lit(True).alias("_known"))
    ce = data.raw("ce_addresses")
    mce = data.raw("mce_records")
    kl = data.raw("kernel_lines")
    parts = [
        _quality("ce_addresses", ce.withColumn("_mk", clean_serial("serial_number")),
                 "collect_time", by_serial),
        _quality("mce_records", mce.withColumn("_mk", clean_serial("serial_number")),
                 "collect_time", by_serial),
        _quality("kernel_lines", kl.withColumn("_mk", clean_hostname("hostname")),
                 "logged_at", by_host),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def lag_rows(data: FleetData) -> DataFrame:
    """(source, arrival_date, lag seconds) of every row with a sane event time."""
    def lags(name, event_col):
        df = data.raw(name).filter(~is_clock_reset(event_col))
        return df.select(F.lit(name).alias("source"),
                         F.to_date("ingested_at").alias("arrival_date"),
                         seconds_between("ingested_at", event_col).alias("lag"))
    return (lags("ce_addresses", "collect_time").unionByName(lags("mce_records", "collect_time"))
            .unionByName(lags("kernel_lines", "logged_at")))


def ingestion_lag_percentiles(data: FleetData) -> DataFrame:
    """Exact nearest-rank lag percentiles per source and arrival day."""
    return nearest_rank_percentiles(lag_rows(data), ["source", "arrival_date"], "lag",
                                    {"p50": 50, "p90": 90, "p99": 99})


def approx_lag_quantiles(data: FleetData, accuracy: int = 10_000) -> DataFrame:
    """Approximate lag quantiles per source and arrival day (exact n and max)."""
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (lag_rows(data).groupBy("source", "arrival_date")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("lag").alias("max"))
            .select("source", "arrival_date", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "max"))


CELL = ["dimm_slot", "rank_id", "bank_id", "row_addr", "col_addr"]


def approx_distinct_cells(data: FleetData, log_size: int = 14) -> DataFrame:
    """Approximate distinct faulty cells per server, by HyperLogLog sketches.

    A sketch has up to ``2 ** log_size`` slots, which gives an error of about 1%.  It
    starts small and grows with its server's cells, as most servers have few.
    """
    rows = data.ce.filter(F.col("col_addr").isNotNull())
    cells = F.hll_sketch_agg(F.xxhash64(*CELL), F.lit(log_size))
    return (rows.groupBy("server_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.hll_sketch_estimate(cells).alias("approx_cells")))


def dimm_fault_modes(data: FleetData) -> DataFrame:
    """Fault shape of each erroring DIMM from its corrected-error addresses."""
    rows = data.ce.filter(F.col("col_addr").isNotNull())
    cells = (rows.groupBy("server_id", *CELL)
             .agg(F.count(F.lit(1)).alias("_r"), F.sum("error_count").alias("_e"),
                  F.min("collect_time").alias("_first"), F.max("collect_time").alias("_last")))
    per = (cells.groupBy("server_id", "dimm_slot")
           .agg(F.sum("_r").alias("n_records"), F.sum("_e").cast("long").alias("n_errors"),
                F.countDistinct("rank_id").alias("n_ranks"),
                F.countDistinct("rank_id", "bank_id").alias("n_banks"),
                F.countDistinct("rank_id", "bank_id", "row_addr").alias("n_rows"),
                F.countDistinct("rank_id", "bank_id", "col_addr").alias("n_cols"),
                F.count(F.lit(1)).alias("n_cells"),
                F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen")))
    mode = (F.when(F.col("n_ranks") >= 2, "multi_rank").when(F.col("n_banks") >= 2, "multi_bank")
            .when(F.col("n_cells") == 1, "cell").when(F.col("n_rows") == 1, "row")
            .when(F.col("n_cols") == 1, "column").otherwise("bank"))
    return per.withColumn("fault_mode", mode).select(
        "server_id", "dimm_slot", F.col("n_records").cast("long").alias("n_records"), "n_errors",
        "n_ranks", "n_banks", "n_rows", "n_cols", F.col("n_cells").cast("long").alias("n_cells"),
        "first_seen", "last_seen", "fault_mode")


def unified_error_timeline(data: FleetData) -> DataFrame:
    """Corrected errors and machine checks as one numbered per-server timeline."""
    null_int = F.lit(None).cast("int")
    ce = data.ce.select("server_id", F.col("collect_time").alias("event_time"),
                        F.lit("ce").alias("source"), F.lit("corrected").alias("kind"),
                        "error_count", "dimm_slot", "rank_id", "bank_id", "row_addr",
                        "col_addr", "device_id", F.lit(None).cast("long").alias("record_id"))
    logged = logged_mce(data.raw("mce_records"), data.servers, data.error_codes)
    mce = logged.select("server_id", F.col("collect_time").alias("event_time"),
                          F.lit("mce").alias("source"),
                          F.coalesce("severity", F.lit("unknown")).alias("kind"),
                          F.lit(1).alias("error_count"), *[null_int.alias(c) for c in
                                                           ["dimm_slot", "rank_id", "bank_id",
                                                            "row_addr", "col_addr",
                                                            "device_id"]],
                          "record_id")
    events = ce.unionByName(mce)
    order = [F.col(c).asc_nulls_first() for c in
             ["event_time", "source", "dimm_slot", "rank_id", "bank_id", "row_addr", "col_addr",
              "device_id", "error_count", "record_id"]]
    numbered = sequence_numbers(events, ["server_id"], floor_bucket("event_time", 60_000_000),
                                order)
    return numbered.select("server_id", "seq", "event_time", "source", "kind", "error_count")


# Reference SQL (DuckDB) for the reports.

_FLAGS = f"""
WITH {CLEAN_CE}, {CLEAN_MCE}, {FAILURES},
flags AS (
  SELECT s.server_id, s.site, s.manufacturer, s.dimm_vendor, s.platform, s.dimm_size_gb,
    s.server_id IN (SELECT server_id FROM ce) AS has_ce,
    s.server_id IN (SELECT server_id FROM mce WHERE unit = 'memory' AND severity <> 'corrected') AS has_ue,
    s.server_id IN (SELECT server_id FROM failures) AS has_fail,
    (SELECT sum(error_count) FROM ce WHERE ce.server_id = s.server_id) AS errors,
    (SELECT count(*) FROM failures f WHERE f.server_id = s.server_id) AS n_fail
  FROM servers s
)"""

FLEET_ERROR_RATES_SQL = _FLAGS + """
SELECT (3 - (grouping(site) + grouping(manufacturer) + grouping(dimm_vendor)))::INTEGER AS level,
  site, manufacturer, dimm_vendor, count(*)::BIGINT AS servers,
  count(*) FILTER (WHERE has_ce)::BIGINT AS ce_servers,
  count(*) FILTER (WHERE has_ue)::BIGINT AS ue_servers,
  count(*) FILTER (WHERE has_fail)::BIGINT AS failed_servers,
  count(*) FILTER (WHERE has_ce) / count(*) AS ce_share,
  count(*) FILTER (WHERE has_ue) / count(*) AS ue_share,
  count(*) FILTER (WHERE has_fail) / count(*) AS failure_share
FROM flags GROUP BY ROLLUP (site, manufacturer, dimm_vendor)
"""

ERROR_CUBE_BY_COHORT_SQL = _FLAGS + """
SELECT (grouping(platform) * 4 + grouping(dimm_vendor) * 2 + grouping(dimm_size_gb))::INTEGER AS grouping_mask,
  platform, dimm_vendor, dimm_size_gb, count(*)::BIGINT AS servers,
  coalesce(sum(errors), 0)::BIGINT AS errors, coalesce(sum(n_fail), 0)::BIGINT AS failures,
  100.0 * coalesce(sum(errors), 0) / count(*) AS errors_per_100,
  100.0 * coalesce(sum(n_fail), 0) / count(*) AS failures_per_100
FROM flags GROUP BY CUBE (platform, dimm_vendor, dimm_size_gb)
"""

FAILURE_RATE_BY_COHORT_SQL = f"""
WITH {FAILURES},
months AS (SELECT unnest([TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2025-02-01 00:00:00+00',
                          TIMESTAMPTZ '2025-03-01 00:00:00+00']) AS m_start),
exp AS (
  SELECT CAST(timezone('UTC', m.m_start) AS DATE) AS month, s.dimm_vendor, s.manufacturer,
    sum(greatest(0.0, (epoch_us(least(coalesce(s.retired_at, m.m_start + INTERVAL 1 MONTH), m.m_start + INTERVAL 1 MONTH))
                    - epoch_us(greatest(s.online_at, m.m_start))) / 86400e6) / 30.0) AS server_months
  FROM servers s, months m GROUP BY ALL
),
f AS (
  SELECT CAST(date_trunc('month', timezone('UTC', f.failure_time)) AS DATE) AS month,
         s.dimm_vendor, s.manufacturer, count(*) AS failures
  FROM failures f JOIN servers s USING (server_id)
  WHERE f.failure_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND f.failure_time < TIMESTAMPTZ '2025-04-01 00:00:00+00'
  GROUP BY ALL
),
j AS (
  SELECT coalesce(e.month, f.month) AS month, coalesce(e.dimm_vendor, f.dimm_vendor) AS dimm_vendor,
         coalesce(e.manufacturer, f.manufacturer) AS manufacturer,
         coalesce(e.server_months, 0.0) AS server_months, coalesce(f.failures, 0)::BIGINT AS failures
  FROM exp e FULL OUTER JOIN f ON e.month = f.month AND e.dimm_vendor IS NOT DISTINCT FROM f.dimm_vendor
       AND e.manufacturer = f.manufacturer
)
SELECT month, dimm_vendor, manufacturer, server_months, failures,
  CASE WHEN server_months > 0 THEN 1000.0 * failures / server_months END AS rate_per_1000
FROM j WHERE server_months > 0 OR failures > 0
"""

HOURLY_ERROR_PROFILE_SQL = f"""
WITH {CLEAN_MCE}
SELECT h.hour::INTEGER AS hour,
  count(m.record_id) FILTER (WHERE m.unit = 'memory')::BIGINT AS memory,
  count(m.record_id) FILTER (WHERE m.unit = 'cache')::BIGINT AS cache,
  count(m.record_id) FILTER (WHERE m.unit = 'interconnect')::BIGINT AS interconnect,
  count(m.record_id) FILTER (WHERE m.unit = 'io')::BIGINT AS io,
  count(m.record_id) FILTER (WHERE m.unit = 'power')::BIGINT AS power,
  count(m.record_id) FILTER (WHERE m.unit = 'internal')::BIGINT AS internal,
  count(m.record_id) FILTER (WHERE m.severity IS NULL)::BIGINT AS unknown,
  count(m.record_id)::BIGINT AS total
FROM range(24) h(hour) LEFT JOIN mce m ON hour(timezone('UTC', m.collect_time)) = h.hour
GROUP BY h.hour
"""

TOP_NOISY_SERVERS_SQL = f"""
WITH {CLEAN_CE},
per AS (SELECT event_date, server_id, sum(error_count)::BIGINT AS errors, count(*)::BIGINT AS records
        FROM ce GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY errors DESC, server_id) AS rank,
             sum(errors) OVER (PARTITION BY event_date) AS tot FROM per)
SELECT event_date, rank::INTEGER AS rank, server_id, errors, records, errors / tot AS share
FROM r WHERE rank <= 10
"""

_FIRST_MCE = """
first_mce AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY ingested_at) AS rn
                 FROM mce_records) WHERE rn = 1
)"""

UNKNOWN_ERROR_CODES_SQL = f"""
WITH {_FIRST_MCE}
SELECT error_code, count(*)::BIGINT AS records,
  count(DISTINCT upper(trim(serial_number, {TRIM})))::BIGINT AS servers,
  min(collect_time) AS first_seen, max(collect_time) AS last_seen,
  list_sort(list(DISTINCT mca_bank)) AS banks
FROM first_mce WHERE error_code NOT IN (SELECT code FROM error_codes)
GROUP BY error_code
"""

DECODE_MCE_STATUS_SQL = f"""
WITH {_FIRST_MCE},
d AS (SELECT *, coalesce(regexp_matches(status_raw, '^0[xX][0-9a-fA-F]{{16}}$'), false) AS wf FROM first_mce)
SELECT record_id, status_raw, wf AS well_formed,
  CASE WHEN wf THEN (('0x' || substr(status_raw, 3, 2))::INTEGER & 128) <> 0 END AS val,
  CASE WHEN wf THEN (('0x' || substr(status_raw, 3, 2))::INTEGER & 64) <> 0 END AS over,
  CASE WHEN wf THEN (('0x' || substr(status_raw, 3, 2))::INTEGER & 32) <> 0 END AS uc,
  CASE WHEN wf THEN (('0x' || substr(status_raw, 3, 2))::INTEGER & 16) <> 0 END AS en,
  CASE WHEN wf THEN (('0x' || substr(status_raw, 3, 2))::INTEGER & 8) <> 0 END AS miscv,
  CASE WHEN wf THEN (('0x' || substr(status_raw, 3, 2))::INTEGER & 4) <> 0 END AS addrv,
  CASE WHEN wf THEN (('0x' || substr(status_raw, 3, 2))::INTEGER & 2) <> 0 END AS pcc,
  CASE WHEN wf THEN ('0x' || substr(status_raw, 15, 4))::INTEGER END AS mca_error_code,
  CASE WHEN wf THEN ('0x' || substr(status_raw, 11, 4))::INTEGER END AS model_code
FROM d
"""

KERNEL_MESSAGE_TEMPLATES_SQL = f"""
WITH t AS (
  SELECT trim(regexp_replace(regexp_replace(regexp_replace(split_part(message, chr(10), 1),
            '0[xX][0-9a-fA-F]+', '<hex>', 'g'), '[0-9]+', '<num>', 'g'), '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), ' ')
         AS template, lower(trim(hostname, {TRIM})) AS host, logged_at, priority
  FROM kernel_lines
)
SELECT template, count(*)::BIGINT AS n_lines, count(DISTINCT host)::BIGINT AS n_hosts,
  min(logged_at) AS first_seen, max(logged_at) AS last_seen, max(priority) AS max_priority
FROM t GROUP BY template
"""

DUPLICATE_TICKET_GROUPS_SQL = f"""
SELECT server_id, failure_time, count(*)::BIGINT AS n_tickets, list_sort(list(ticket_id)) AS ticket_ids,
  list_sort(list(DISTINCT lower(trim(category, {TRIM})))) AS categories,
  arg_min(ticket_id, (reported_at, ticket_id)) AS keep_ticket_id,
  (epoch_us(max(reported_at)) - epoch_us(min(reported_at))) / 3600e6 AS span_hours
FROM repair_tickets GROUP BY server_id, failure_time HAVING count(*) >= 2
"""

RETIRED_SERVER_ACTIVITY_SQL = f"""
WITH r AS (SELECT server_id, serial_number, hostname, retired_at FROM servers WHERE retired_at IS NOT NULL),
ev AS (
  SELECT r.server_id, 'ce_addresses' AS source, r.retired_at, c.collect_time AS t
  FROM ce_addresses c JOIN r ON r.serial_number = upper(trim(c.serial_number, {TRIM}))
  UNION ALL
  SELECT r.server_id, 'mce_records', r.retired_at, m.collect_time
  FROM mce_records m JOIN r ON r.serial_number = upper(trim(m.serial_number, {TRIM}))
  UNION ALL
  SELECT r.server_id, 'kernel_lines', r.retired_at, k.logged_at
  FROM kernel_lines k JOIN r ON r.hostname = lower(trim(k.hostname, {TRIM}))
  UNION ALL
  SELECT r.server_id, 'sel_records', r.retired_at, s.received_at
  FROM sel_records s JOIN r ON r.server_id = s.server_id
)
SELECT server_id, source, retired_at, count(*)::BIGINT AS rows_after, min(t) AS first_after,
  max(t) AS last_after
FROM ev WHERE t >= TIMESTAMPTZ '2010-01-01 00:00:00+00' AND t > retired_at
GROUP BY server_id, source, retired_at
"""

RESOLVE_SERVER_KEYS_SQL = f"""
WITH raw AS (
  SELECT 'ce_addresses' AS source, serial_number AS raw_key, 's' AS kind FROM ce_addresses
  UNION ALL SELECT 'mce_records', serial_number, 's' FROM mce_records
  UNION ALL SELECT 'repair_tickets', serial_number, 's' FROM repair_tickets
  UNION ALL SELECT 'kernel_lines', hostname, 'h' FROM kernel_lines
  UNION ALL SELECT 'sel_records', CAST(server_id AS VARCHAR), 'i' FROM sel_records
  UNION ALL SELECT 'sensor_readings', CAST(server_id AS VARCHAR), 'i' FROM sensor_readings
),
g AS (SELECT source, raw_key, kind, count(*)::BIGINT AS n_rows FROM raw GROUP BY ALL)
SELECT g.source, g.raw_key,
  CASE g.kind WHEN 's' THEN (SELECT server_id FROM servers WHERE serial_number = upper(trim(g.raw_key, {TRIM})))
              WHEN 'h' THEN (SELECT server_id FROM servers WHERE hostname = lower(trim(g.raw_key, {TRIM})))
              ELSE (SELECT server_id FROM servers WHERE CAST(server_id AS VARCHAR) = g.raw_key) END AS server_id,
  g.n_rows
FROM g
"""

DATA_QUALITY_REPORT_SQL = f"""
WITH src AS (
  SELECT 'ce_addresses' AS source, CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date,
    ingested_at, collect_time AS t, upper(trim(serial_number, {TRIM})) NOT IN (SELECT serial_number FROM servers) AS unmatched,
    hash(serial_number, dimm_slot, rank_id, bank_id, row_addr, col_addr, device_id, error_count, collect_time, ingested_at) AS h,
    (serial_number, dimm_slot, rank_id, bank_id, row_addr, col_addr, device_id, error_count, collect_time, ingested_at)::VARCHAR AS rowtext
  FROM ce_addresses
  UNION ALL
  SELECT 'mce_records', CAST(timezone('UTC', ingested_at) AS DATE), ingested_at, collect_time,
    upper(trim(serial_number, {TRIM})) NOT IN (SELECT serial_number FROM servers), 0,
    (record_id, serial_number, collect_time, error_code, mca_bank, status_raw, socket_id, core_id, transaction_type, ingested_at)::VARCHAR
  FROM mce_records
  UNION ALL
  SELECT 'kernel_lines', CAST(timezone('UTC', ingested_at) AS DATE), ingested_at, logged_at,
    lower(trim(hostname, {TRIM})) NOT IN (SELECT hostname FROM servers), 0,
    (line_id, hostname, serial_number, logged_at, facility, priority, message, ingested_at)::VARCHAR
  FROM kernel_lines
)
SELECT source, arrival_date, count(*)::BIGINT AS n_rows,
  (count(*) - count(DISTINCT rowtext))::BIGINT AS n_copies,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(t) > 3600e6)::BIGINT AS n_late,
  count(*) FILTER (WHERE t < TIMESTAMPTZ '2010-01-01 00:00:00+00')::BIGINT AS n_clock_reset,
  count(*) FILTER (WHERE unmatched)::BIGINT AS n_unmatched
FROM src GROUP BY source, arrival_date
"""

_LAGS = """
lags AS (
  SELECT 'ce_addresses' AS source, CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date,
         (epoch_us(ingested_at) - epoch_us(collect_time)) / 1e6 AS lag
  FROM ce_addresses WHERE collect_time >= TIMESTAMPTZ '2010-01-01 00:00:00+00'
  UNION ALL
  SELECT 'mce_records', CAST(timezone('UTC', ingested_at) AS DATE), (epoch_us(ingested_at) - epoch_us(collect_time)) / 1e6
  FROM mce_records WHERE collect_time >= TIMESTAMPTZ '2010-01-01 00:00:00+00'
  UNION ALL
  SELECT 'kernel_lines', CAST(timezone('UTC', ingested_at) AS DATE), (epoch_us(ingested_at) - epoch_us(logged_at)) / 1e6
  FROM kernel_lines WHERE logged_at >= TIMESTAMPTZ '2010-01-01 00:00:00+00'
)"""

INGESTION_LAG_PERCENTILES_SQL = f"""
WITH {_LAGS},
r AS (SELECT *, row_number() OVER (PARTITION BY source, arrival_date ORDER BY lag) AS rn,
             count(*) OVER (PARTITION BY source, arrival_date) AS n FROM lags)
SELECT source, arrival_date, n::BIGINT AS n,
  max(lag) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50,
  max(lag) FILTER (WHERE rn = (90 * n + 99) // 100) AS p90,
  max(lag) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99,
  max(lag) AS max
FROM r GROUP BY source, arrival_date, n
"""

DIMM_FAULT_MODES_SQL = f"""
WITH {CLEAN_CE},
d AS (
  SELECT server_id, dimm_slot, count(*)::BIGINT AS n_records, sum(error_count)::BIGINT AS n_errors,
    count(DISTINCT rank_id)::BIGINT AS n_ranks, count(DISTINCT (rank_id, bank_id))::BIGINT AS n_banks,
    count(DISTINCT (rank_id, bank_id, row_addr))::BIGINT AS n_rows,
    count(DISTINCT (rank_id, bank_id, col_addr))::BIGINT AS n_cols,
    count(DISTINCT (rank_id, bank_id, row_addr, col_addr))::BIGINT AS n_cells,
    min(collect_time) AS first_seen, max(collect_time) AS last_seen
  FROM ce WHERE col_addr IS NOT NULL GROUP BY server_id, dimm_slot
)
SELECT *, CASE WHEN n_ranks >= 2 THEN 'multi_rank' WHEN n_banks >= 2 THEN 'multi_bank'
  WHEN n_cells = 1 THEN 'cell' WHEN n_rows = 1 THEN 'row' WHEN n_cols = 1 THEN 'column' ELSE 'bank' END AS fault_mode
FROM d
"""

UNIFIED_ERROR_TIMELINE_SQL = f"""
WITH {CLEAN_CE}, {LOGGED_MCE},
ev AS (
  SELECT server_id, collect_time AS event_time, 'ce' AS source, 'corrected' AS kind, error_count,
         dimm_slot, rank_id, bank_id, row_addr, col_addr, device_id, NULL::BIGINT AS record_id FROM ce
  UNION ALL
  SELECT server_id, collect_time, 'mce', coalesce(severity, 'unknown'), 1, NULL, NULL, NULL, NULL, NULL, NULL,
         record_id FROM mce
)
SELECT server_id, row_number() OVER (PARTITION BY server_id ORDER BY event_time, source,
  dimm_slot NULLS FIRST, rank_id NULLS FIRST, bank_id NULLS FIRST, row_addr NULLS FIRST,
  col_addr NULLS FIRST, device_id NULLS FIRST, error_count, record_id NULLS FIRST)::BIGINT AS seq,
  event_time, source, kind, error_count
FROM ev
"""

DAILY_FLEET_SUMMARY_SQL = f"""
WITH {CLEAN_CE}, {CLEAN_MCE}, {FAILURES}, {GRID_SQL},
days AS (SELECT cutoff, count(*) AS in_service FROM grid GROUP BY cutoff)
SELECT d.cutoff, d.in_service::BIGINT AS in_service,
  (SELECT count(DISTINCT server_id) FROM ce WHERE collect_time > d.cutoff - INTERVAL 1 DAY AND collect_time <= d.cutoff)::BIGINT AS ce_servers,
  coalesce((SELECT sum(error_count) FROM ce WHERE collect_time > d.cutoff - INTERVAL 1 DAY AND collect_time <= d.cutoff), 0)::BIGINT AS ce_errors,
  (SELECT count(DISTINCT server_id) FROM mce WHERE unit = 'memory' AND severity <> 'corrected'
     AND collect_time > d.cutoff - INTERVAL 1 DAY AND collect_time <= d.cutoff)::BIGINT AS ue_servers,
  (SELECT count(*) FROM failures WHERE failure_time > d.cutoff - INTERVAL 1 DAY AND failure_time <= d.cutoff)::BIGINT AS failures
FROM days d
"""
