"""Exact integer time arithmetic on microsecond timestamps.

Daily cutoffs are UTC midnights and windows are half-open, ``(c - L, c]``.
Working in integer microseconds keeps every boundary exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch (UTC)."""
    return F.unix_micros(col_of(ts))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a bigint column, also for negative values.

    ``value - pmod(value, d)`` is an exact multiple of ``d``; dividing it in
    double precision is exact while it stays below 2**53 (microsecond
    timestamps until the year 2255).
    """
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def floor_bucket(ts: Column | str, width_us: int) -> Column:
    """Index of the bucket ``[k*w, (k+1)*w)`` that holds ``ts``."""
    return floor_div(micros(ts), width_us)


def cutoff_bucket(ts: Column | str, width_us: int) -> Column:
    """Index ``k`` of the bucket ``((k-1)*w, k*w]`` that holds ``ts``.

    For daily buckets ``k * w`` is the first cutoff whose trailing day
    contains ``ts``; an event exactly at midnight belongs to that midnight.
    """
    return floor_div(micros(ts) - F.lit(1), width_us) + F.lit(1)


def day_to_timestamp(day_index: Column) -> Column:
    return F.timestamp_micros(day_index * F.lit(US_PER_DAY))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in hours, as a double."""
    return (micros(later) - micros(earlier)) / F.lit(float(US_PER_HOUR))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(float(US_PER_SECOND))


def ts_literal(value: str) -> Column:
    """A UTC timestamp literal such as ``'2025-04-01 00:00:00'``."""
    return F.lit(value).cast("timestamp")


def parse_duration_us(value) -> int:
    """Accept microseconds, a ``datetime.timedelta`` or text like '6 hours'."""
    import datetime as _dt
    if isinstance(value, _dt.timedelta):
        return int(round(value.total_seconds() * US_PER_SECOND))
    if isinstance(value, (int, float)):
        return int(value)
    amount, unit = str(value).split()
    unit = unit.lower().rstrip("s")
    scale = {"microsecond": 1, "second": US_PER_SECOND, "minute": US_PER_MINUTE,
             "hour": US_PER_HOUR, "day": US_PER_DAY, "week": 7 * US_PER_DAY}[unit]
    return int(float(amount) * scale)
