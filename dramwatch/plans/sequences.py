"""The order in which kinds of errors set in before memory failures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramwatch.functions.timecols import US_PER_DAY, floor_div, micros, parse_duration_us
from dramwatch.session import run_dir
from dramwatch.sources.sinks import read_written, write_table

FAILURE = ["server_id", "failure_time"]


def onsets(failures: DataFrame, kinds: DataFrame, lookback: str = "7 days") -> DataFrame:
    """When each kind of event first occurred in the time before each failure.

    ``kinds`` holds server_id, _t and item.  Whole days are looked up in a summary with one
    row per server, kind and day; single events only on the day in which the time begins.
    """
    start = micros("failure_time") - F.lit(parse_duration_us(lookback))
    f = failures.select(*FAILURE).distinct()
    events = kinds.select("server_id", "item", micros("_t").alias("_at"), floor_div(micros("_t"), US_PER_DAY).alias("_day"))
    first_day = floor_div(start, US_PER_DAY)
    edge = f.withColumn("_day", first_day).join(events, ["server_id", "_day"]).filter(F.col("_at") >= start)
    days = events.groupBy("server_id", "item", "_day").agg(F.min("_at").alias("_at"))
    last_day = floor_div(micros("failure_time"), US_PER_DAY)
    # A time of less than a day may begin and end on the same one.
    later = F.filter(F.sequence(first_day, last_day), lambda day: day > first_day)
    whole = f.withColumn("_day", F.explode(later)).join(days, ["server_id", "_day"])
    columns = [*FAILURE, "item", "_at"]
    return (edge.select(*columns).unionByName(whole.select(*columns))
            .filter(F.col("_at") < micros("failure_time")).groupBy(*FAILURE, "item")
            .agg(F.min("_at").alias("onset")))


def ordered_failure_precursors(failures: DataFrame, kinds: DataFrame, min_support: float = 0.2,
                               max_gap: str = "24 hours") -> DataFrame:
    """Every frequent sequence of error kinds that set in one after the other before failures.

    A failure shows a sequence if each kind sets in after the one before it, by at most
    ``max_gap``; other kinds may set in between.  ``support`` is the share of failures that
    show it, and ``order_share`` the share among those that have all its kinds.

    Sequences grow by one kind at a time.  A failure has one onset of each kind, so what
    must be known of a sequence is only, for each failure with all its kinds, when the
    last one set in, or that the order is broken.  Each length is stored before the next.
    """
    spark, gap = failures.sparkSession, parse_duration_us(max_gap)
    path = run_dir(spark, "onset_sequences")
    n = failures.select(*FAILURE).distinct().count()

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{path}/{name}")
        return read_written(df, f"{path}/{name}")

    frequent = (F.col("n_failures") >= 2) & (F.col("n_failures") / F.lit(float(max(n, 1))) >= min_support)
    starts = stored(onsets(failures, kinds), "onsets")
    common = starts.groupBy("item").agg(F.count(F.lit(1)).alias("n_failures")).filter(frequent).select("item")
    starts = stored(starts.join(common, "item"), "common_onsets")
    shown = starts.select(F.array("item").alias("items"), *FAILURE, F.col("onset").alias("last"))
    found: list[DataFrame] = []
    while True:
        size = len(found) + 2
        follows = (F.col("onset") > F.col("last")) & (F.col("onset") <= F.col("last") + gap)
        longer = (shown.join(starts, FAILURE).filter(~F.array_contains("items", F.col("item")))
                  .select(F.concat("items", F.array("item")).alias("items"), *FAILURE,
                          F.when(follows, F.col("onset")).alias("last")))
        counts = stored(longer.groupBy("items").agg(F.count("last").alias("n_failures"), F.count(F.lit(1)).alias("_all"))
                        .filter(frequent), f"sequences_{size}")
        found.append(counts)
        if counts.isEmpty():
            break
        shown = stored(longer.join(counts.select("items"), "items"), f"shown_{size}")
    return reduce(DataFrame.unionByName, found).select(
        "items", F.size("items").alias("size"), "n_failures", (F.col("n_failures") / F.lit(float(max(n, 1)))).alias("support"),
        (F.col("n_failures") / F.col("_all")).alias("order_share"))
