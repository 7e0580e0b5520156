"""The streaming jobs.

Arrival order is the order in which files land.  Each job cleans rows with
the same expressions as the batch ingest jobs.  Ingest jobs drop a row as a
copy only within a limited time of its first arrival (``RecentCopies``); each
micro-batch replaces its own ``batch_id`` partitions, so a batch replayed
after a failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dramwatch.functions import kernel as K
from dramwatch.sources import ingest, schemas
from dramwatch.sources.sinks import write_table
from dramwatch.streaming.common import read_landing, to_batches, to_table
from dramwatch.streaming.copies import RecentCopies


def key_types(schema: StructType, names: list[str]) -> dict[str, str]:
    """Type names of the given columns."""
    return {name: schema[name].dataType.simpleString() for name in names}


def _write_batch(rows: DataFrame, batch_id: int, path: str, *partition_by: str) -> None:
    write_table(rows.withColumn("batch_id", F.lit(batch_id)), path, [*partition_by, "batch_id"])


def _ce_rows(spark: SparkSession, source: str, servers: DataFrame,
             max_files: int | None) -> DataFrame:
    raw = read_landing(spark, source, schemas.CE_ADDRESSES, max_files)
    return ingest.ce_rows(raw, servers)


def ingest_ce_stream(spark: SparkSession, source: str, servers: DataFrame, out: str,
                     checkpoint: str, copy_window: str = "1 hour", available_now: bool = True,
                     max_files: int | None = None) -> list[StreamingQuery]:
    """Clean corrected-error rows as they arrive, plus a quarantine stream.

    A good row is a copy when an equal row (all columns but ingested_at)
    arrived at most ``copy_window`` earlier; copies are dropped.
    """
    rows = _ce_rows(spark, source, servers, max_files)
    copies = RecentCopies(f"{checkpoint}/ce_recent",
                          key_types(schemas.CE_ADDRESSES, schemas.CE_RECORD_COLUMNS),
                          "ingested_at", copy_window)

    def write_good(batch: DataFrame, batch_id: int) -> None:
        good = copies.drop(batch, batch_id).withColumn("event_date", F.to_date("collect_time"))
        _write_batch(good.select(*ingest.CE_COLUMNS), batch_id, f"{out}/ce_addresses", "event_date")

    bad = rows.filter(F.col("reason").isNotNull()).drop("server_id")
    return [to_batches(rows.filter(F.col("reason").isNull()), write_good, f"{checkpoint}/ce_good",
                       available_now=available_now),
            to_table(bad, f"{out}/ce_addresses_quarantine", f"{checkpoint}/ce_bad",
                     available_now=available_now)]


def _clean_ce_events(spark, source, servers, delay, max_files) -> DataFrame:
    rows = _ce_rows(spark, source, servers, max_files).filter(F.col("reason").isNull())
    return (rows.withWatermark("collect_time", delay)
            .dropDuplicatesWithinWatermark(schemas.CE_RECORD_COLUMNS))


def _hourly(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.window("collect_time", "1 hour").alias("w"), "server_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("error_count").cast("long").alias("errors"))
            .select("server_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "records", "errors"))


def ce_window_counts_stream(spark: SparkSession, source: str, servers: DataFrame, out: str,
                            checkpoint: str, delay: str = "1 hour", available_now: bool = True,
                            max_files: int | None = None) -> StreamingQuery:
    """Hourly corrected-error counts per server; closed windows are appended.

    Rows more than ``delay`` behind the largest event time seen are late
    and are not counted; a window is written once the watermark passes it.
    """
    counts = _hourly(_clean_ce_events(spark, source, servers, delay, max_files))
    return to_table(counts, out, checkpoint, available_now=available_now)


def ce_storm_alerts_stream(spark: SparkSession, source: str, servers: DataFrame, out: str,
                           checkpoint: str, min_errors: int = 100, delay: str = "1 hour",
                           available_now: bool = True,
                           max_files: int | None = None) -> StreamingQuery:
    """One alert per server-hour whose corrected errors reach ``min_errors``."""
    counts = _hourly(_clean_ce_events(spark, source, servers, delay, max_files))
    storms = counts.filter(F.col("errors") >= min_errors).select(
        "server_id", "window_start", "errors")
    return to_table(storms, out, checkpoint, available_now=available_now)


def _mce_rows(spark, source, servers, max_files) -> DataFrame:
    return read_landing(spark, source, schemas.MCE_RECORDS, max_files)


def dedup_mce_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                     keep_for: str = "3 days", available_now: bool = True,
                     max_files: int | None = None) -> StreamingQuery:
    """Pass each machine-check record on once; a resend more than ``keep_for``
    after the row last passed on is passed on again."""
    copies = RecentCopies(f"{checkpoint}/recent", {"record_id": "bigint"}, "ingested_at",
                          keep_for, since_passed=True)
    return to_batches(_mce_rows(spark, source, None, max_files),
                      lambda batch, i: _write_batch(copies.drop(batch, i), i, out),
                      f"{checkpoint}/progress", available_now=available_now)


def clean_mce(raw: DataFrame, servers: DataFrame, error_codes: DataFrame) -> DataFrame:
    """Usable machine-check rows with the catalog's unit and severity."""
    rows = ingest.mce_rows(raw, servers).filter(F.col("reason").isNull())
    catalog = F.broadcast(error_codes.select(F.col("code").alias("error_code"), "unit",
                                             "severity"))
    return rows.join(catalog, "error_code", "left").withColumn(
        "event_date", F.to_date("collect_time"))


def memory_ue_alerts_stream(spark: SparkSession, source: str, servers: DataFrame,
                            error_codes: DataFrame, out: str, checkpoint: str,
                            available_now: bool = True,
                            max_files: int | None = None) -> StreamingQuery:
    """Alert once per server and day on the first uncorrected memory error to arrive.

    Each micro-batch keeps its first qualifying arrival per (server, day)
    -- a grouped minimum over (ingested_at, record_id) -- and drops keys
    already alerted in earlier batches.  A batch writes its own folder
    ``batch_id=<n>`` with overwrite, so a batch replayed after a failure
    rewrites the same rows instead of adding them again.
    """
    raw = _mce_rows(spark, source, servers, max_files)
    qualifying = clean_mce(raw, servers, error_codes).filter(ingest.is_memory_ue())
    keys = ["server_id", "event_date"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = (batch.groupBy(*keys)
                  .agg(F.min(F.struct("ingested_at", "record_id", "collect_time")).alias("_f"))
                  .select(*keys, F.col("_f.record_id").alias("alert_record_id"),
                          F.col("_f.collect_time").alias("collect_time"),
                          F.col("_f.ingested_at").alias("ingested_at")))
        session = batch.sparkSession
        try:
            earlier = (session.read.parquet(out).filter(F.col("batch_id") < batch_id)
                       .select(*keys))
            firsts = firsts.join(earlier, keys, "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        firsts.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return to_batches(qualifying, write_batch, checkpoint, available_now=available_now)


def sensor_averages_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           delay: str = "4 hours", available_now: bool = True,
                           max_files: int | None = None) -> StreamingQuery:
    """Hourly mean and maximum per (server, sensor) of valid readings."""
    raw = read_landing(spark, source, schemas.SENSOR_READINGS, max_files)
    v = F.col("value")
    valid = (raw.withWatermark("read_at", delay)
             .dropDuplicatesWithinWatermark(["server_id", "sensor", "read_at"])
             .filter(v.isNotNull() & ~F.isnan(v) & ~v.isin(*ingest.SENSOR_SENTINELS)))
    agg = (valid.groupBy(F.window("read_at", "1 hour").alias("w"), "server_id", "sensor")
           .agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean_value"),
                F.max(v).alias("max_value"))
           .select("server_id", "sensor", F.col("w.start").alias("window_start"), "n",
                   "mean_value", "max_value"))
    return to_table(agg, out, checkpoint, available_now=available_now)


def kernel_parse_stream(spark: SparkSession, source: str, servers: DataFrame, out: str,
                        checkpoint: str, copy_window: str = "2 hours",
                        available_now: bool = True,
                        max_files: int | None = None) -> StreamingQuery:
    """Memory events from arriving kernel lines, resent lines dropped within copy_window."""
    line = K.first_line(F.col("message"))
    # Only the digest of a message is remembered; messages can be long.
    events = (read_landing(spark, source, schemas.KERNEL_LINES, max_files)
              .filter(K.event_class(line).isNotNull())
              .withColumn("digest", F.sha2("message", 256)))
    copies = RecentCopies(f"{checkpoint}/recent", {"hostname": "string", "logged_at": "timestamp",
                                                   "digest": "string"}, "ingested_at", copy_window)

    def write_events(batch: DataFrame, batch_id: int) -> None:
        table = ingest.parse_kernel(copies.drop(batch, batch_id), servers, fold_copies=False)
        _write_batch(table.withColumn("log_date", F.to_date("logged_at")), batch_id, out,
                     "log_date")

    return to_batches(events, write_events, f"{checkpoint}/progress", available_now=available_now)


def sel_ingest_stream(spark: SparkSession, source: str, servers: DataFrame, out: str,
                      checkpoint: str, copy_window: str = "1 day", available_now: bool = True,
                      max_files: int | None = None) -> StreamingQuery:
    """Parse arriving BMC event JSON; readable rows to the table, others to quarantine."""
    copies = RecentCopies(f"{checkpoint}/recent", {"record_id": "bigint"}, "received_at",
                          copy_window)

    def write_both(batch: DataFrame, batch_id: int) -> None:
        rows = ingest.sel_rows_parsed(copies.drop(batch, batch_id), servers)
        good = ingest.sel_good_columns(rows.filter(F.col("reason").isNull()))
        bad = rows.filter(F.col("reason").isNotNull()).select(
            "record_id", "server_id", "received_at", "body", "reason")
        _write_batch(good, batch_id, f"{out}/sel_records", "event_date")
        _write_batch(bad, batch_id, f"{out}/sel_records_quarantine")

    return to_batches(read_landing(spark, source, schemas.SEL_RECORDS, max_files), write_both,
                      f"{checkpoint}/progress", available_now=available_now)
