"""Ingest jobs: raw collector output to clean, typed tables.

Each cleaner returns the kept rows and, where rows can be unusable, a
quarantine of the rejected rows with a ``reason``.  The rules:

* keys: serials are trimmed and upper-cased, host names trimmed and
  lower-cased, before matching inventory; unmatched rows are quarantined;
* clock resets: event times before 2010-01-01 are quarantined;
* copies: resent rows collapse to one, keeping the earliest arrival, so the
  result does not depend on arrival order and reruns give the same table.

Joins against inventory (``servers``) and the error-code catalog are plain
equi-joins; Spark broadcasts them when their measured size is under the
session's broadcast threshold and shuffles otherwise.  The catalog is a fixed
36-row table, so it is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramwatch.functions import kernel as K
from dramwatch.functions import mce_status as S
from dramwatch.functions import sel as SEL
from dramwatch.functions.keys import clean_category, clean_hostname, clean_serial, is_clock_reset
from dramwatch.sources.schemas import CE_RECORD_COLUMNS

CE_COLUMNS = ["server_id", "serial_number", "dimm_slot", "rank_id", "bank_id", "row_addr",
              "col_addr", "device_id", "error_count", "collect_time", "ingested_at", "event_date"]

MCE_COLUMNS = ["record_id", "server_id", "serial_number", "collect_time", "error_code", "unit",
               "severity", "mca_bank", "status_hex", "uncorrected", "overflow", "pcc",
               "socket_id", "core_id", "transaction_type", "ingested_at", "event_date"]

KERNEL_COLUMNS = ["line_id", "server_id", "logged_at", "event_class", "error_count", "channel",
                  "slot", "rank_id", "row_addr", "col_addr", "recovery"]

SEL_COLUMNS = ["record_id", "server_id", "event_time", "received_at", "sel_type", "sensor",
               "event", "severity", "asserted", "event_date"]

SENSOR_COLUMNS = ["server_id", "sensor", "read_at", "value", "valid", "read_date"]

FAILURE_COLUMNS = ["server_id", "failure_time", "first_reported_at", "n_tickets",
                   "failure_type", "dimm_slot"]

# Sentinel values BMCs write when a sensor read fails.
SENSOR_SENTINELS = [-999.0, 255.0]


def serial_index(servers: DataFrame) -> DataFrame:
    """Inventory keyed by serial number: (serial_number, server_id)."""
    return servers.select("serial_number", "server_id")


def hostname_index(servers: DataFrame) -> DataFrame:
    return servers.select(F.col("hostname").alias("_host"), "server_id")


def _resolve_serial(raw: DataFrame, servers: DataFrame) -> DataFrame:
    """Replace the raw serial by the clean one and attach server_id (null if none)."""
    keyed = raw.withColumn("serial_number", clean_serial("serial_number"))
    return keyed.join(serial_index(servers), "serial_number", "left")


def ce_rows(ce_raw: DataFrame, servers: DataFrame) -> DataFrame:
    """Every raw corrected-error row with its clean serial, server and reject reason."""
    r = _resolve_serial(ce_raw, servers)
    reason = (F.when(F.col("server_id").isNull(), F.lit("unknown_server"))
              .when(is_clock_reset("collect_time"), F.lit("clock_reset"))
              .when(F.col("error_count").isNull() | (F.col("error_count") < 1),
                    F.lit("bad_error_count")))
    return r.withColumn("reason", reason)


def clean_ce(ce_raw: DataFrame, servers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean corrected-error address records.

    Copies (equal in every column but ``ingested_at``, nulls equal) collapse
    to one row with the earliest arrival.  They are folded before the join to
    the inventory: grouping after it would reuse the join's partitioning by
    serial number and gather one server's storm in one task.
    """
    rows = ce_rows(ce_raw, servers)
    records = (ce_raw.withColumn("serial_number", clean_serial("serial_number"))
               .filter(~is_clock_reset("collect_time") & (F.col("error_count") >= 1))
               .groupBy(*CE_RECORD_COLUMNS).agg(F.min("ingested_at").alias("ingested_at")))
    good = (records.join(serial_index(servers).filter(F.col("server_id").isNotNull()), "serial_number")
            .withColumn("event_date", F.to_date("collect_time"))
            .select(*CE_COLUMNS))
    bad = rows.filter(F.col("reason").isNotNull())
    return good, bad


def mce_rows(mce_raw: DataFrame, servers: DataFrame) -> DataFrame:
    r = _resolve_serial(mce_raw, servers)
    reason = (F.when(F.col("server_id").isNull(), F.lit("unknown_server"))
              .when(is_clock_reset("collect_time"), F.lit("clock_reset"))
              .when(~S.is_well_formed(F.col("status_raw")), F.lit("malformed_status")))
    return r.withColumn("reason", reason)


def first_copy_per(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order_col``.

    A struct minimum is an ordinary aggregate, so it combines map-side and a
    record resent many times costs no more than a small one.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    picked = df.groupBy(key).agg(F.min(F.struct(order_col, *others)).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in [order_col, *others]])


def logged_mce(mce_raw: DataFrame, servers: DataFrame, error_codes: DataFrame) -> DataFrame:
    """Every machine check of a known server, also those whose status register can't be read."""
    rows = mce_rows(mce_raw, servers).filter(
        F.coalesce("reason", F.lit("malformed_status")) == "malformed_status").drop("reason")
    catalog = F.broadcast(error_codes.select(F.col("code").alias("error_code"), "severity"))
    return first_copy_per(rows, "record_id", "ingested_at").join(catalog, "error_code", "left")


def clean_mce(mce_raw: DataFrame, servers: DataFrame,
              error_codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Machine-check records: one row per record_id, decoded and catalogued."""
    rows = mce_rows(mce_raw, servers)
    good = first_copy_per(rows.filter(F.col("reason").isNull()).drop("reason"),
                          "record_id", "ingested_at")
    catalog = F.broadcast(error_codes.select(F.col("code").alias("error_code"), "unit",
                                             "severity"))
    status = F.col("status_raw")
    out = (good.join(catalog, "error_code", "left")
           .withColumn("status_hex", F.lower(status))
           .withColumn("uncorrected", S.status_bit(status, 61))
           .withColumn("overflow", S.status_bit(status, 62))
           .withColumn("pcc", S.status_bit(status, 57))
           .withColumn("event_date", F.to_date("collect_time"))
           .select(*MCE_COLUMNS))
    bad = rows.filter(F.col("reason").isNotNull())
    return out, bad


def is_memory_ue(unit: str = "unit", severity: str = "severity"):
    """A catalogued memory error that the hardware did not correct."""
    return (F.col(unit) == "memory") & (F.col(severity) != "corrected")


def parse_kernel(kernel_raw: DataFrame, servers: DataFrame,
                 fold_copies: bool = True) -> DataFrame:
    """Memory events from kernel lines, one row per distinct line.

    Lines resent under a new line_id (same host, time and message) count once
    with the smallest line_id, unless ``fold_copies`` is off.  Lines of unknown
    hosts and lines that are not memory events are left out.
    """
    keyed = (kernel_raw.select("line_id", "hostname", "logged_at", "message")
             .withColumn("_host", clean_hostname("hostname"))
             .withColumn("_line", K.first_line(F.col("message")))
             .withColumn("event_class", K.event_class(F.col("_line")))
             .filter(F.col("event_class").isNotNull()))
    distinct = keyed if not fold_copies else (
        keyed.groupBy("_host", "logged_at", "message")
        .agg(F.min(F.struct("line_id", "_line", "event_class")).alias("_f"))
        .select("_host", "logged_at", "_f.*"))
    resolved = distinct.join(hostname_index(servers), "_host", "inner")
    line = F.col("_line")
    fields = K.edac_fields(line)
    is_edac = F.col("event_class").isin("edac_ce", "edac_ue")
    out = resolved
    for name, expr in fields.items():
        out = out.withColumn(name, F.when(is_edac, expr))
    out = out.withColumn("recovery", F.when(F.col("event_class") == "memory_failure",
                                            K.recovery_result(line)))
    return out.select(*KERNEL_COLUMNS)


def sel_rows(sel_raw: DataFrame, servers: DataFrame) -> DataFrame:
    """SEL records, one per record_id, parsed, with a reject reason."""
    return sel_rows_parsed(first_copy_per(sel_raw, "record_id", "received_at"), servers)


def sel_rows_parsed(one: DataFrame, servers: DataFrame) -> DataFrame:
    """Parse SEL bodies and give each row its reject reason (null when usable)."""
    body = F.col("body")
    parsed = one.withColumn("_j", SEL.parse_body(body))
    ts = SEL.ts_of(F.col("_j.ts"))
    known = servers.select(F.col("server_id").alias("_sid"), F.lit(True).alias("_known"))
    parsed = (parsed.withColumn("event_time", ts)
              .join(known, F.col("server_id") == F.col("_sid"), "left"))
    reason = (F.when(body.isNull() | (F.btrim(body) == ""), F.lit("empty_body"))
              .when(~SEL.body_is_object(body), F.lit("invalid_json"))
              .when(F.col("_j.ts").isNull() | F.is_variant_null(F.col("_j.ts")),
                    F.lit("missing_ts"))
              .when(F.col("event_time").isNull(), F.lit("unreadable_ts"))
              .when(F.col("_known").isNull(), F.lit("unknown_server")))
    return parsed.withColumn("reason", reason)


def sel_good_columns(rows: DataFrame) -> DataFrame:
    return rows.select("record_id", "server_id", "event_time", "received_at",
                       F.col("_j.type").alias("sel_type"), F.col("_j.sensor").alias("sensor"),
                       F.col("_j.event").alias("event"),
                       F.lower(F.col("_j.severity")).alias("severity"),
                       F.col("_j.asserted").alias("asserted"),
                       F.to_date("event_time").alias("event_date"))


def clean_sel(sel_raw: DataFrame, servers: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = sel_rows(sel_raw, servers)
    good = sel_good_columns(rows.filter(F.col("reason").isNull()))
    bad = rows.filter(F.col("reason").isNotNull()).select(
        "record_id", "server_id", "received_at", "body", "reason")
    return good, bad


def clean_sensors(readings_raw: DataFrame) -> DataFrame:
    """One reading per (server, sensor, time) with failed reads voided."""
    value = F.col("value")
    one = readings_raw.groupBy("server_id", "sensor", "read_at").agg(F.max(value).alias("value"))
    voided = F.when(value.isNull() | F.isnan(value) | value.isin(*SENSOR_SENTINELS),
                    F.lit(None).cast("double")).otherwise(value)
    return (one.withColumn("value", voided)
            .withColumn("valid", F.col("value").isNotNull())
            .withColumn("read_date", F.to_date("read_at"))
            .select(*SENSOR_COLUMNS))


def failure_events(tickets: DataFrame) -> DataFrame:
    """One memory failure per (server, failure_time) from non-cancelled tickets."""
    counted = tickets.filter((clean_category("category") == "memory")
                             & (F.col("status") != "cancelled"))
    return (counted.groupBy("server_id", "failure_time")
            .agg(F.min("reported_at").alias("first_reported_at"),
                 F.count(F.lit(1)).alias("n_tickets"),
                 F.min("failure_type").alias("failure_type"),
                 F.min("dimm_slot").alias("dimm_slot"))
            .select(*FAILURE_COLUMNS))
