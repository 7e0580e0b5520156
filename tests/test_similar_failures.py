"""Similar past failures on a few made-up events with known cosines."""

import datetime as dt
import math

import pytest

from dramwatch.plans import similar_failures

T = dt.datetime
DAY = (T(2025, 3, 31) - T(1970, 1, 1)).days
KINDS = [  # server, time, kind
    (1, T(2025, 3, 31), "ce"), (1, T(2025, 3, 24), "ue"),     # at the cutoff: in; a week before: out
    (2, T(2025, 2, 1), "ce"), (2, T(2025, 2, 8), "ue"),       # a week before the failure: in; at it: out
    (3, T(2025, 2, 2), "ce"), (3, T(2025, 2, 3), "ue"),
    (4, T(2025, 2, 2), "ue"), (5, T(2025, 2, 2), "ce"), (7, T(2025, 2, 5), "ce")]
FAILURES = [(s, T(2025, 2, 8), reported, 1, None if s == 3 else s)
            for s, reported in ((2, T(2025, 2, 9)), (3, T(2025, 2, 9)), (4, T(2025, 2, 9)),
                                (5, T(2025, 3, 31, 0, 0, 1)),   # not known yet at the cutoff
                                (6, T(2025, 2, 9)),              # nothing logged before it
                                (7, T(2025, 3, 31)))]


@pytest.mark.parametrize("blocks", [(1000, 10000), (1, 2)])
def test_ranks_by_cosine(spark, monkeypatch, blocks):
    monkeypatch.setattr(similar_failures, "ALERT_BLOCK", blocks[0])
    monkeypatch.setattr(similar_failures, "FAILURE_BLOCK", blocks[1])
    # Only the first alert is recent and has events.
    alerts = spark.createDataFrame([(1, DAY), (1, DAY - 7), (9, DAY)], "server_id long, cutoff_day long")
    failures = spark.createDataFrame(FAILURES, "server_id long, failure_time timestamp, "
                                     "first_reported_at timestamp, failure_type int, dimm_slot int")
    kinds = spark.createDataFrame(KINDS, "server_id long, _t timestamp, item string")
    rows = similar_failures.similar_past_failures(alerts, failures, kinds).orderBy("rank").collect()
    assert [(r.server_id, r.cutoff_day, r["rank"], r.failed_server_id, r.dimm_slot) for r in rows] == [
        (1, DAY, 1, 2, 2), (1, DAY, 2, 7, 7), (1, DAY, 3, 3, None)]
    assert [r.similarity for r in rows] == pytest.approx([1, 1, 1 / math.sqrt(2)])
    assert similar_failures.similar_past_failures(alerts, failures.limit(0), kinds).count() == 0
    assert similar_failures.similar_past_failures(alerts.limit(0), failures, kinds).count() == 0
