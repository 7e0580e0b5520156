"""Ordered precursors against a search over all orders, on made-up events."""

import datetime as dt
import itertools
import random

import pytest

from dramwatch.plans import sequences

FAILED = dt.datetime(2025, 2, 10, 9, 30, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def brute_force(failures, kinds, support=0.2, gap=24 * HOUR):
    first = []
    for server, failed in failures:
        own = {}
        for s, t, item in kinds:
            if s == server and failed - 168 * HOUR <= t < failed:
                own[item] = min(t, own.get(item, t))
        first.append(own)
    out = {}
    items = sorted({k for own in first for k in own})
    for size in range(2, len(items) + 1):
        for order in itertools.permutations(items, size):
            having = [own for own in first if all(k in own for k in order)]
            n = sum(all(dt.timedelta(0) < own[b] - own[a] <= gap for a, b in itertools.pairwise(order)) for own in having)
            if n >= max(2, support * len(first)):
                out[order] = n, n / len(first), n / len(having)
    return out


def test_equals_search_over_all_orders(spark):
    rng = random.Random(8)
    failures = [(s, FAILED + rng.randrange(50) * HOUR) for s in range(14)] + [(1, FAILED + 100 * HOUR), (99, FAILED)]
    kinds = [(s, FAILED - 168 * HOUR, "e") for s in range(3)]          # just inside the time or before it
    for s in range(14):
        at = FAILED - rng.randrange(80, 170) * HOUR
        for item in "abcd":
            at += rng.choice([0, 3, 6, 6, 12, 24, 25]) * HOUR
            kinds += [(s, at + k * HOUR, item) for k in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))]
    f = spark.createDataFrame(failures, "server_id long, failure_time timestamp")
    k = spark.createDataFrame(kinds, "server_id long, _t timestamp, item string")
    got = {tuple(r["items"]): (r.n_failures, r.support, r.order_share)
           for r in sequences.ordered_failure_precursors(f, k).collect()}
    wanted = brute_force(failures, kinds)
    assert got.keys() == wanted.keys() and max(map(len, got)) > 2
    assert all(got[x] == pytest.approx(wanted[x]) for x in got)
    assert sequences.ordered_failure_precursors(f, k.limit(0)).count() == 0
    assert sequences.ordered_failure_precursors(f.limit(0), k).count() == 0
