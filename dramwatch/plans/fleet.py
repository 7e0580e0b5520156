"""FleetData: the raw tables of one data folder and their cleaned forms.

Jobs take a ``FleetData`` instead of loose DataFrames so that every job
cleans each source the same way.  Cleaned tables are lazy DataFrames: a job
that only needs corrected errors never touches the kernel log, and Catalyst
prunes the columns a job does not use down to the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dramwatch.session import prepare
from dramwatch.sources import ingest
from dramwatch.sources.tables import read_table

# Defaults shared by the jobs (UTC).
GRID_START = "2025-01-02 00:00:00"
GRID_END = "2025-04-01 00:00:00"
DATA_END = "2025-04-01 00:00:00"


# Arrival-time column of each log table, used to rebuild a table as of an arrival time.
ARRIVAL_TIME = {
    "ce_addresses": "ingested_at",
    "mce_records": "ingested_at",
    "kernel_lines": "ingested_at",
    "sel_records": "received_at",
    "sensor_readings": "read_at",
}

# Event-time column of each log table, used to bound a run to a time range.
EVENT_TIME = {
    "ce_addresses": "collect_time",
    "mce_records": "collect_time",
    "kernel_lines": "logged_at",
    "sensor_readings": "read_at",
}


class FleetData:
    """Raw and cleaned tables of the fleet, read from ``root``.

    ``since`` and ``until`` (UTC timestamps, inclusive) restrict the log
    sources to an event-time range, e.g. the week before one cutoff when
    scoring a single day.  The filters reach the Parquet scan, and they do
    not change cleaning: copies share their event time, so a copy is never
    cut off from its original.
    """

    def __init__(self, spark: SparkSession, root: str, since: str | None = None,
                 until: str | None = None, arrived_after: str | None = None,
                 arrived_until: str | None = None):
        self.spark = prepare(spark)
        self.root = root
        self.since = since
        self.until = until
        self.arrived_after = arrived_after
        self.arrived_until = arrived_until

    def _bounded(self, df: DataFrame, col: str) -> DataFrame:
        if self.since is not None:
            df = df.filter(F.col(col) >= F.lit(self.since).cast("timestamp"))
        if self.until is not None:
            df = df.filter(F.col(col) <= F.lit(self.until).cast("timestamp"))
        return df

    def raw(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        arrival = ARRIVAL_TIME.get(name)
        if arrival and self.arrived_after is not None:
            df = df.filter(F.col(arrival) > F.lit(self.arrived_after).cast("timestamp"))
        if arrival and self.arrived_until is not None:
            df = df.filter(F.col(arrival) <= F.lit(self.arrived_until).cast("timestamp"))
        col = EVENT_TIME.get(name)
        return self._bounded(df, col) if col else df

    # -- inventory and catalog -------------------------------------------
    @cached_property
    def servers(self) -> DataFrame:
        return self.raw("servers")

    @cached_property
    def error_codes(self) -> DataFrame:
        return self.raw("error_codes")

    # -- cleaned sources -------------------------------------------------
    @cached_property
    def _ce(self) -> tuple[DataFrame, DataFrame]:
        return ingest.clean_ce(self.raw("ce_addresses"), self.servers)

    @property
    def ce(self) -> DataFrame:
        """Corrected-error rows as the ingest job keeps them."""
        return self._ce[0]

    @property
    def ce_quarantine(self) -> DataFrame:
        return self._ce[1]

    @cached_property
    def _mce(self) -> tuple[DataFrame, DataFrame]:
        return ingest.clean_mce(self.raw("mce_records"), self.servers, self.error_codes)

    @property
    def mce(self) -> DataFrame:
        """Machine-check records, one per record_id, decoded and catalogued."""
        return self._mce[0]

    @property
    def mce_quarantine(self) -> DataFrame:
        return self._mce[1]

    @property
    def memory_ue(self) -> DataFrame:
        """Machine checks of catalogued memory errors that were not corrected."""
        return self.mce.filter(ingest.is_memory_ue())

    @cached_property
    def kernel(self) -> DataFrame:
        return ingest.parse_kernel(self.raw("kernel_lines"), self.servers)

    @cached_property
    def _sel(self) -> tuple[DataFrame, DataFrame]:
        return ingest.clean_sel(self.raw("sel_records"), self.servers)

    @property
    def sel(self) -> DataFrame:
        return self._bounded(self._sel[0], "event_time")

    @property
    def sel_quarantine(self) -> DataFrame:
        return self._sel[1]

    @cached_property
    def sensors(self) -> DataFrame:
        """Readings, one per (server, sensor, time), failed reads voided."""
        return ingest.clean_sensors(self.raw("sensor_readings"))

    def valid_readings(self, sensor: str | None = None) -> DataFrame:
        df = self.sensors.filter(F.col("valid"))
        return df if sensor is None else df.filter(F.col("sensor") == sensor)

    @cached_property
    def failures(self) -> DataFrame:
        """Memory failure events from the repair tickets."""
        return ingest.failure_events(self.raw("repair_tickets"))


class StoredFleetData(FleetData):
    """A FleetData whose cleaned corrected errors were written once and are read back.

    The feature table uses the corrected errors in five branches; with
    column pruning each branch would repeat the cleaning shuffle of the
    largest table.  Storing the cleaned rows once in the work folder turns
    that into one shuffle and one scan per branch.  The table is transient
    and read whole, so it is not partitioned.
    """

    def __init__(self, spark: SparkSession, root: str, ce_path: str,
                 since: str | None = None, until: str | None = None):
        super().__init__(spark, root, since, until)
        self.ce_path = ce_path

    @classmethod
    def store(cls, data: FleetData, tables: str) -> "StoredFleetData":
        from dramwatch.sources.sinks import write_table
        path = f"{tables}/ce"
        write_table(data.ce, path)
        return cls(data.spark, data.root, path, data.since, data.until)

    @cached_property
    def _ce(self):
        fresh = FleetData(self.spark, self.root, self.since, self.until)
        stored = self.spark.read.schema(fresh.ce.schema).parquet(self.ce_path)
        return self._bounded(stored, "collect_time"), fresh.ce_quarantine
