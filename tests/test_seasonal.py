"""Seasonal residuals against a direct fit, on made-up series and the fleet's."""

import datetime as dt
import math

import numpy as np
import pytest

from dramwatch import jobs
from dramwatch.plans import seasonal

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def direct(times, values):
    t = np.array([x.replace(tzinfo=dt.timezone.utc).timestamp() for x in times])
    angles = [2 * np.pi * (t % p) / p for p in (86400, 604800)]
    x = np.column_stack([np.ones(len(t))] + [f(a) for a in angles for f in (np.sin, np.cos)])
    expected = x @ np.linalg.lstsq(x, np.array(values), rcond=1e-9)[0]
    return expected, math.sqrt(((values - expected) ** 2).sum() / (len(t) - 5))


def check(rows):
    by_series = {}
    for r in rows:
        by_series.setdefault((r.server_id, r.sensor), []).append(r)
    for own in by_series.values():
        times = [r.read_at for r in own]
        if len(own) < 42 or max(times) - min(times) < dt.timedelta(14):
            assert all(r.expected is None and r.z is None for r in own)
            continue
        expected, s = direct(times, np.array([r.value for r in own]))
        assert [r.expected for r in own] == pytest.approx(expected, rel=1e-6, abs=1e-6)
        if s < 1e-6:
            assert all(r.z is None for r in own)
        else:
            assert [r.z for r in own] == pytest.approx([(r.value - e) / s for r, e in zip(own, expected)], abs=1e-4)
    return by_series


def test_planted_anomaly_and_odd_series(spark):
    rng = np.random.default_rng(1)

    def series(server, hours, n, value):
        return [(server, "t", START + dt.timedelta(hours=hours * i), float(value(hours * i))) for i in range(n)]

    def cycles(h):
        return 40 + 5 * math.sin(2 * math.pi * h / 24) + 2 * math.cos(2 * math.pi * h / 168)

    rows = (series(1, 4, 200, lambda h: cycles(h) + rng.normal(0, 0.1) + 3 * (h == 400))
            + series(2, 24, 60, lambda h: 7 + rng.normal())      # one reading a day: the daily cycle is unknown
            + series(3, 4, 41, cycles) + series(4, 1, 100, cycles)   # too few, too short
            + series(5, 4, 100, lambda h: 8))
    table = spark.createDataFrame(rows, "server_id long, sensor string, read_at timestamp, value double")
    got = check(seasonal.sensor_seasonal_residuals(table).collect())
    assert len(got) == 5 and got[5, "t"][0].z is None and got[5, "t"][0].expected == pytest.approx(8)
    assert max(got[1, "t"], key=lambda r: abs(r.z)).read_at.timestamp() == (START + dt.timedelta(hours=400)).timestamp()
    assert seasonal.sensor_seasonal_residuals(table.limit(0)).count() == 0


def test_fleet_readings(spark, root001):
    assert len(check(jobs.sensor_seasonal_residuals(spark, root001).collect())) > 3
