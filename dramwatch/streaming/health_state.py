"""A live per-server health record, upserted as errors stream in.

Corrected errors and machine checks are cleaned as their ingest jobs do.  Each
micro-batch adds up its rows by server, adds that to the state the previous batch
left and stores the result as a new version (one small row per server), so a batch
that fails half-way and is replayed loses and repeats nothing.  Rows are dropped only
as copies of a recent arrival (``RecentCopies``), never for being late: the state is a
sum over all rows, whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dramwatch.sources import ingest, schemas
from dramwatch.streaming.common import read_landing, to_batches
from dramwatch.streaming.copies import RecentCopies
from dramwatch.streaming.jobs import clean_mce, key_types
from dramwatch.streaming.versions import VersionedTable

STATE_SCHEMA = ("server_id bigint, ce_records bigint, ce_errors bigint, first_ce timestamp, "
                "last_ce timestamp, mce_records bigint, memory_ue bigint, last_ue timestamp")


def _arrivals(spark, ce_source, mce_source, max_files) -> DataFrame:
    """Raw rows of both logs in one stream, each in a column of its own."""
    ce = read_landing(spark, ce_source, schemas.CE_ADDRESSES, max_files)
    mce = read_landing(spark, mce_source, schemas.MCE_RECORDS, max_files)
    columns = {"ce": F.struct(*ce.columns), "mce": F.struct(*mce.columns)}
    return (ce.select(columns["ce"].alias("ce"))
            .unionByName(mce.select(columns["mce"].alias("mce")), allowMissingColumns=True))


def _increments(ce: DataFrame, mce: DataFrame) -> DataFrame:
    """What cleaned corrected errors and machine checks add to the state."""
    null_ts = F.lit(None).cast("timestamp")
    ce = ce.select("server_id", F.lit(1).alias("ce_records"),
                   F.col("error_count").cast("long").alias("ce_errors"),
                   F.col("collect_time").alias("first_ce"), F.col("collect_time").alias("last_ce"),
                   F.lit(0).alias("mce_records"), F.lit(0).alias("memory_ue"),
                   null_ts.alias("last_ue"))
    ue = ingest.is_memory_ue()
    mce = mce.select("server_id", F.lit(0).alias("ce_records"),
                     F.lit(0).cast("long").alias("ce_errors"), null_ts.alias("first_ce"),
                     null_ts.alias("last_ce"), F.lit(1).alias("mce_records"),
                     F.when(ue, 1).otherwise(0).alias("memory_ue"),
                     F.when(ue, F.col("collect_time")).alias("last_ue"))
    return ce.unionByName(mce)


def merge_increments(batch: DataFrame, batch_id: int, state: VersionedTable) -> None:
    """Add one micro-batch of increments to the state of the batch before."""
    merged = state.before(batch.sparkSession, batch_id).unionByName(batch)
    sums = [F.sum(c).cast("long").alias(c)
            for c in ["ce_records", "ce_errors", "mce_records", "memory_ue"]]
    state.write(merged.groupBy("server_id").agg(
        *sums, F.min("first_ce").alias("first_ce"), F.max("last_ce").alias("last_ce"),
        F.max("last_ue").alias("last_ue")), batch_id)


def server_health_stream(spark: SparkSession, ce_source: str, mce_source: str,
                         servers: DataFrame, error_codes: DataFrame, state_path: str,
                         checkpoint: str, available_now: bool = True,
                         max_files: int | None = None) -> StreamingQuery:
    """Keep the health record of every server up to date with two landing folders."""
    state = VersionedTable(state_path, STATE_SCHEMA)
    ce_copies = RecentCopies(f"{checkpoint}/ce_recent",
                             key_types(schemas.CE_ADDRESSES, schemas.CE_RECORD_COLUMNS),
                             "ingested_at", "1 hour")
    mce_copies = RecentCopies(f"{checkpoint}/mce_recent", {"record_id": "bigint"}, "ingested_at",
                              "3 days", since_passed=True)

    def merge(batch: DataFrame, batch_id: int) -> None:
        ce = ingest.ce_rows(batch.filter("ce is not null").select("ce.*"), servers) \
            .filter(F.col("reason").isNull())
        mce = mce_copies.drop(batch.filter("mce is not null").select("mce.*"), batch_id)
        merge_increments(_increments(ce_copies.drop(ce, batch_id), clean_mce(mce, servers, error_codes)),
                         batch_id, state)

    return to_batches(_arrivals(spark, ce_source, mce_source, max_files), merge,
                      f"{checkpoint}/progress", available_now=available_now)


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The current health record of every server seen so far."""
    return VersionedTable(state_path, STATE_SCHEMA).latest(spark)
