"""Copies in a stream: hand-made arrivals just inside and just outside the limit."""

import datetime as dt

import pytest

from dramwatch.streaming.copies import RecentCopies
from dramwatch.streaming.health_state import STATE_SCHEMA, merge_increments, read_state
from dramwatch.streaming.versions import VersionedTable

SCHEMA = "id int, part string, seen timestamp, line int"


def _at(minutes):
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minutes)


def _passed(spark, path, batches, since_passed=False):
    lines = []
    for n, rows in enumerate(batches):
        # A new object per batch, as after a restart.
        copies = RecentCopies(path, {"id": "int", "part": "string"}, "seen", "1 hour", since_passed)
        batch = spark.createDataFrame([(i, p, _at(m), line) for i, p, m, line in rows], SCHEMA)
        first = [r["line"] for r in copies.drop(batch, n).collect()]
        again = [r["line"] for r in copies.drop(batch, n).collect()]
        assert sorted(first) == sorted(again)  # a replayed batch gives the same rows
        lines += first
    return sorted(lines)


ROWS = [(1, "a", 0, 10), (1, None, 0, 11), (2, "a", 0, 12),
        (1, "a", 60, 20), (1, None, 61, 21), (2, "a", 59, 22),
        (1, "a", 119, 30), (2, "a", 121, 31), (2, "a", 121, 32)]


@pytest.mark.parametrize("cuts", [[0, 9], [0, 3, 9], [0, 3, 6, 9], [0, 4, 4, 7, 9]])
def test_limit_holds_within_and_across_batches(spark, tmp_path, cuts):
    batches = [ROWS[a:b] for a, b in zip(cuts, cuts[1:])]
    assert _passed(spark, str(tmp_path / "arrived"), batches) == [10, 11, 12, 21, 31]
    # (1, "a"): 60 minutes after the passed row is a copy, 119 minutes after it is not
    assert _passed(spark, str(tmp_path / "passed"), batches, True) == [10, 11, 12, 21, 30, 31]


def test_half_written_version_is_ignored(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "t"), "n int")
    assert table.latest(spark).count() == 0
    for i in range(4):
        table.write(spark.createDataFrame([(i,)], "n int"), i)
    # a crash before the end of batch 4: files without a success marker
    (tmp_path / "t" / "version=4").mkdir()
    assert [r["n"] for r in table.latest(spark).collect()] == [3]
    assert [r["n"] for r in table.before(spark, 4).collect()] == [3]
    assert sorted(p.name for p in (tmp_path / "t").iterdir()) == \
        ["version=2", "version=3", "version=4"]


def test_health_state_survives_a_replayed_batch(spark, tmp_path):
    state = VersionedTable(str(tmp_path / "health"), STATE_SCHEMA)
    steps = [[(1, 1, 5, _at(3), _at(3), 0, 0, None), (2, 0, 0, None, None, 1, 1, _at(9))],
             [(1, 1, 2, _at(1), _at(1), 0, 0, None), (1, 0, 0, None, None, 1, 0, None)]]
    for n, rows in enumerate(steps):
        for _ in range(2):  # written, then replayed as after a crash
            merge_increments(spark.createDataFrame(rows, STATE_SCHEMA), n, state)
    found = {r["server_id"]: tuple(r)[1:]
             for r in read_state(spark, state.path).select(
                 "server_id", "ce_records", "ce_errors", "first_ce", "last_ce", "mce_records",
                 "memory_ue", "last_ue").collect()}
    assert found == {1: (2, 7, _at(1), _at(3), 1, 0, None), 2: (0, 0, None, None, 1, 1, _at(9))}
