"""Telemetry without its daily and weekly cycles."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dramwatch.functions.timecols import US_PER_DAY, micros
from dramwatch.plans.fleet import FleetData
from dramwatch.session import run_dir
from dramwatch.sources.sinks import read_written, write_table

PERIODS = [US_PER_DAY, 7 * US_PER_DAY]
TERMS = 1 + 2 * len(PERIODS)
LEAST_READINGS, LEAST_DAYS = 42, 14
SERIES = ["server_id", "sensor"]


def _terms() -> list[Column]:
    """A constant, and a sine and a cosine of each period."""
    out = [F.lit(1.0)]
    for period in PERIODS:
        angle = F.pmod(micros("read_at"), F.lit(period)) * (2 * math.pi / period)
        out += [F.sin(angle), F.cos(angle)]
    return out


def _solve(sums: Column) -> Column:
    """Coefficients of least squares from a series' sums of products.

    Where readings can't tell terms apart, as with one reading a day, the smallest
    coefficients are taken; the fitted values are the same for all solutions.
    """
    @F.arrow_udf("array<double>")
    def solve(rows: pa.Array) -> pa.Array:
        s = np.array(rows.to_pylist(), float).reshape(len(rows), TERMS + 1, TERMS)
        fitted = np.linalg.pinv(s[:, :TERMS], rcond=1e-11, hermitian=True) @ s[:, TERMS, :, None]
        return pa.array(list(fitted[:, :, 0]), pa.list_(pa.float64()))

    return solve(sums)


def sensor_seasonal_residuals(readings: DataFrame) -> DataFrame:
    """Each valid reading with the value its cycles predict, and how unusual the difference is.

    Every series of a server's sensor is fitted with a daily and a weekly cycle.  The fit
    needs only sums over the series, so no task gathers its readings.  ``z`` is the
    difference in standard deviations of the series' differences.  Series with fewer than
    ``LEAST_READINGS`` readings or ``LEAST_DAYS`` days get no prediction, and those that
    follow their cycles exactly no ``z``.
    """
    terms = _terms()
    products = [F.sum(a * b) for a in terms for b in terms] + [F.sum(F.col("value") * t) for t in terms]
    t = micros("read_at")
    series = (readings.groupBy(*SERIES)
              .agg(F.count(F.lit(1)).alias("_n"), (F.max(t) - F.min(t)).alias("_span"),
                   F.array(*products).alias("_sums"))
              .filter((F.col("_n") >= LEAST_READINGS) & (F.col("_span") >= LEAST_DAYS * US_PER_DAY))
              .select(*SERIES, "_n", _solve(F.col("_sums")).alias("_fit")))
    expected = sum((F.col("_fit")[i] * term for i, term in enumerate(terms)), F.lit(0.0))
    fitted = readings.join(series, SERIES).select(*SERIES, "read_at", "value", "_n", expected.alias("expected"))
    spread = fitted.groupBy(*SERIES).agg(F.sqrt(
        F.sum(F.pow(F.col("value") - F.col("expected"), F.lit(2))) / (F.max("_n") - TERMS)).alias("_s"))
    expected = F.when(F.col("_fit").isNotNull(), expected)
    return (readings.join(series, SERIES, "left").join(spread, SERIES, "left")
            .select(*SERIES, "read_at", "value", expected.alias("expected"),
                    F.when(F.col("_s") >= 1e-6, (F.col("value") - expected) / F.col("_s")).alias("z")))


def stored_readings(data: FleetData) -> DataFrame:
    """Valid finite readings without copies, stored once as they are read several times."""
    rows = data.valid_readings().filter(F.abs("value") < float("inf")).select(*SERIES, "read_at", "value")
    path = run_dir(data.spark, "readings")
    write_table(rows, path)
    return read_written(rows, path)
