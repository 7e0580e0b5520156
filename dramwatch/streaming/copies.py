"""Dropping rows that a collector sends again within a limited time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramwatch.functions.timecols import micros, parse_duration_us
from dramwatch.streaming.versions import VersionedTable


class RecentCopies:
    """Tells first arrivals from copies, within and across micro-batches.

    Rows with equal ``keys`` (nulls equal) are copies when they arrive at most
    ``window`` after the one before; copies further apart are kept.  With
    ``since_passed`` the time counts from the last row that was passed on, not
    from the last that arrived.  Of copies arriving at the same time, the
    smallest row in column order stays.

    Rows are expected roughly in order of arrival: a key is remembered until
    arrivals are ``window`` past it, so the memory holds the keys of that
    time span and not the whole history.
    """

    def __init__(self, path: str, key_types: dict[str, str], arrival: str, window: str,
                 since_passed: bool = False):
        fields = ", ".join(f"{k}: {t}" for k, t in key_types.items())
        self.memory = VersionedTable(
            path, f"_key struct<{fields}>, _last bigint, _passed array<bigint>")
        self.keys: Sequence[str] = list(key_types)
        self.arrival, self.since_passed = arrival, since_passed
        self.window = parse_duration_us(window)

    def drop(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of ``batch`` to pass on."""
        spark = batch.sparkSession
        rows = batch.withColumn("_key", F.struct(*self.keys)).withColumn("_t", micros(self.arrival))
        known = self.memory.before(spark, batch_id).select("_key", "_last")
        newest = known.agg(F.max("_last")).first()[0]
        if newest is not None:
            known = known.filter(F.col("_last") >= newest - self.window)

        # Only arrival times are gathered per key, and equal ones count once.
        times = (rows.select("_key", F.lit(None).cast("long").alias("_last"), "_t")
                 .unionByName(known.withColumn("_t", F.lit(None).cast("long")))
                 .groupBy("_key").agg(F.max("_last").alias("_last"),
                                      F.array_sort(F.collect_set("_t")).alias("_times")))

        def step(state, t):
            first = state["last"].isNull() | (t - state["last"] > F.lit(self.window))
            last = F.when(first, t).otherwise(state["last"]) if self.since_passed else \
                F.greatest(t, state["last"])
            return F.struct(last.alias("last"),
                            F.when(first, F.concat(state["passed"], F.array(t)))
                            .otherwise(state["passed"]).alias("passed"))

        start = F.struct(F.col("_last").alias("last"),
                         F.array().cast("array<bigint>").alias("passed"))
        folded = times.select("_key", F.aggregate("_times", start, step).alias("_s")).select(
            "_key", F.col("_s.last").alias("_last"), F.col("_s.passed").alias("_passed"))
        passed = self.memory.write(folded, batch_id).select(
            "_key", F.explode("_passed").alias("_t"))
        one = rows.groupBy("_key", "_t").agg(F.min(F.struct(*batch.columns)).alias("_row"))
        return one.join(passed, ["_key", "_t"]).select("_row.*")
