"""Uncorrected memory errors matched across two logs as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dramwatch.plans.daily_counts import SEL_UNCORRECTABLE
from dramwatch.sources import ingest, schemas
from dramwatch.streaming.common import read_landing, to_table
from dramwatch.streaming.jobs import clean_mce

CONFIRMED = ("server_id bigint, mce_record_id bigint, mce_time timestamp, bmc_record_id bigint, "
             "bmc_time timestamp")


def _events(rows: DataFrame, side: str, is_event, delay: str) -> DataFrame:
    """One event for each record id, as long as copies may still come.

    The watermark follows every row of the log, not only its rare events.  The filter
    therefore comes after it, and names the time so that Spark leaves it there.
    """
    return (rows.select("server_id", F.col("record_id").alias(f"{side}_record_id"),
                        F.col("_time").alias(f"{side}_time"), is_event.alias("_event"))
            .withWatermark(f"{side}_time", delay)
            .filter(F.when(F.col(f"{side}_time").isNotNull(), F.col("_event")))
            .drop("_event").dropDuplicatesWithinWatermark([f"{side}_record_id"]))


def confirmed_errors_stream(spark: SparkSession, mce_source: str, sel_source: str, servers: DataFrame,
                            error_codes: DataFrame, out: str, checkpoint: str, within: str = "10 minutes",
                            delay: str = "7 days", available_now: bool = True,
                            max_files: int | None = None) -> StreamingQuery:
    """Pairs of a machine check and a BMC event of one server at most ``within`` apart.

    An event that only one log reported comes out alone, once nothing within ``delay`` can
    still confirm it.  Events more than ``delay`` behind both logs are ignored.
    """
    mce = clean_mce(read_landing(spark, mce_source, schemas.MCE_RECORDS, max_files), servers, error_codes)
    sel = ingest.sel_rows_parsed(read_landing(spark, sel_source, schemas.SEL_RECORDS, max_files), servers)
    sel = ingest.sel_good_columns(sel.filter(F.col("reason").isNull()))
    asserted = F.coalesce("asserted", F.lit(True))
    left = _events(mce.withColumn("_time", F.col("collect_time")), "mce", ingest.is_memory_ue(), delay)
    right = _events(sel.withColumn("_time", F.col("event_time")), "bmc",
                    (F.col("sel_type") == "Memory") & (F.col("event") == SEL_UNCORRECTABLE) & asserted, delay)
    span = F.expr(f"INTERVAL {within}")
    near = ((F.col("m.server_id") == F.col("b.server_id")) & (F.col("bmc_time") >= F.col("mce_time") - span)
            & (F.col("bmc_time") <= F.col("mce_time") + span))
    matched = left.alias("m").join(right.alias("b"), near, "full_outer").select(
        F.coalesce("m.server_id", "b.server_id").alias("server_id"), "mce_record_id", "mce_time",
        "bmc_record_id", "bmc_time")
    return to_table(matched, out, checkpoint, available_now=available_now)
