"""Past failures that looked most like a server's last week.

What a server logged in a week is its profile: one weight for each kind of
event.  Recent alerts are a small set compared with all past failures.  Both are
cut into blocks, and each pair of blocks is compared as two matrices in a task
of its own, which passes on only the nearest failures of each alert.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dramwatch.functions.timecols import US_PER_DAY, micros, parse_duration_us, ts_literal
from dramwatch.operators.windowtotals import window_totals
from dramwatch.plans.features import KEY
from dramwatch.plans.fleet import DATA_END
from dramwatch.session import run_dir
from dramwatch.sources.sinks import read_written, write_table

ALERT_BLOCK, FAILURE_BLOCK = 1_000, 10_000


def profiles(windows: DataFrame, kinds: DataFrame) -> DataFrame:
    """``windows`` with ``profile``: ln(1 + rows) of each event kind in ``[start, end)``.

    Windows without any event are left out.  ``kinds`` holds ``server_id``,
    ``t`` (microseconds) and ``item``.
    """
    own = windows.join(kinds.select("server_id", "item").distinct(), "server_id")
    counted = window_totals(own, kinds.withColumn("n", F.lit(1)), ["server_id", "item"], ["n"])
    weight = F.struct("item", F.log1p("n").alias("weight"))
    return (counted.filter(F.col("n") > 0).groupBy(*windows.columns)
            .agg(F.map_from_entries(F.collect_list(weight)).alias("profile")))


def _nearest(k: int):
    def nearest(alerts: pd.DataFrame, failures: pd.DataFrame) -> pd.DataFrame:
        items = sorted({i for p in failures["profile"] for i in p} | {i for p in alerts["profile"] for i in p})
        unit = []
        for side in (alerts, failures):
            weights = np.array([[p.get(i, 0.0) for i in items] for p in side["profile"]])
            weights = weights.reshape(len(side), len(items))   # also if this side has no rows
            unit.append(weights / np.linalg.norm(weights, axis=1, keepdims=True))
        similarity = unit[0] @ unit[1].T
        failed, server = failures["failed_at"].to_numpy(), failures["server_id"].to_numpy()
        reported = failures["reported_at"].to_numpy()
        out = []
        for row, alert in zip(similarity, alerts.itertuples()):
            known = np.flatnonzero(reported <= alert.cutoff_at)
            best = known[np.lexsort((server[known], -failed[known], -np.round(row[known], 9)))[:k]]
            out += [(alert.server_id, alert.cutoff_day, server[i], failed[i], row[i]) for i in best]
        return pd.DataFrame(out, columns=["server_id", "cutoff_day", "failed_server_id", "failed_at",
                                          "similarity"])
    return nearest


def similar_past_failures(alerts: DataFrame, failures: DataFrame, kinds: DataFrame,
                          as_of: str = DATA_END, lookback="7 days", k: int = 3) -> DataFrame:
    """The ``k`` past failures most similar to each alert of the ``lookback`` before ``as_of``.

    Similarity is the cosine of the two profiles.  A failure counts as past once
    it was reported by the alert's cutoff.  Ties go to the later failure, then to
    the smaller server id.  Alerts and failures without events are left out.
    """
    spark, span = alerts.sparkSession, F.lit(parse_duration_us(lookback))
    kinds = kinds.select("server_id", micros("_t").alias("t"), "item")
    cutoff, now, failed = F.col("cutoff_day") * F.lit(US_PER_DAY), micros(ts_literal(as_of)), micros("failure_time")
    # An alert's window is open at its start and closed at the cutoff.
    recent = alerts.filter((cutoff > now - span) & (cutoff <= now)).select(
        *KEY, cutoff.alias("cutoff_at"), (cutoff - span + 1).alias("start"), (cutoff + 1).alias("end"))
    past = failures.filter(F.col("first_reported_at") <= ts_literal(as_of)).select(
        "server_id", failed.alias("failed_at"), micros("first_reported_at").alias("reported_at"),
        (failed - span).alias("start"), failed.alias("end"))
    path = run_dir(spark, "similar_failures")
    sides = []
    for name, windows in (("alerts", recent), ("failures", past)):
        found = profiles(windows, kinds)
        write_table(found, f"{path}/{name}")
        sides.append(read_written(found, f"{path}/{name}"))
    recent, past = sides
    n_alerts = -(-recent.count() // ALERT_BLOCK) or 1
    n_failures = -(-past.count() // FAILURE_BLOCK) or 1

    def block(column: str, blocks: int) -> F.Column:
        return F.pmod(F.xxhash64("server_id", column), F.lit(blocks))

    def every(blocks: int) -> F.Column:
        return F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))

    left = recent.withColumn("_a", block("cutoff_day", n_alerts)).withColumn("_f", every(n_failures))
    right = past.withColumn("_f", block("failed_at", n_failures)).withColumn("_a", every(n_alerts))
    near = left.groupBy("_a", "_f").cogroup(right.groupBy("_a", "_f")).applyInPandas(
        _nearest(k), "server_id long, cutoff_day long, failed_server_id long, failed_at long, similarity double")
    best = Window.partitionBy(*KEY).orderBy(F.round("similarity", 9).desc(), F.desc("failed_at"), "failed_server_id")
    ended = failures.select(F.col("server_id").alias("failed_server_id"), failed.alias("failed_at"),
                            "failure_time", "failure_type", "dimm_slot")
    return (near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .join(ended, ["failed_server_id", "failed_at"])
            .select(*KEY, "rank", "failed_server_id", "failure_time", "similarity", "failure_type",
                    "dimm_slot"))
