import datetime as dt

import pytest
from comparison import assert_same_rows

from dramwatch import jobs
from dramwatch.plans import surges


@pytest.mark.parametrize("scale", ["root001", "root01"])
def test_matches_sql_over_all_groups(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(jobs.explain_error_surge(spark, root), root, surges.EXPLAIN_ERROR_SURGE_SQL)


class Fleet:
    """Made-up servers of two vendors and two racks, some without either."""

    def __init__(self, spark, errors):
        self.servers = spark.createDataFrame(
            [(i, "s", f"r{i % 2}" if i else None, "m", "p", None if i < 4 else "v") for i in range(12)],
            "server_id long, site string, rack string, manufacturer string, platform string, dimm_vendor string")
        self.ce = spark.createDataFrame(errors, "server_id long, event_date date, error_count int")


def test_planted_group_is_named(spark):
    day = dt.date(2025, 2, 10)
    usual = [(i, day - dt.timedelta(d), 7) for i in range(12) for d in range(1, 8)]
    # Servers 1 and 3 (rack r1, no vendor) log far more; server 9 far less than usual.
    fleet = Fleet(spark, usual + [(i, day, 7) for i in range(12) if i != 9] + [(1, day, 200), (3, day, 200)])
    row, = surges.explain_error_surge(fleet, start=str(day - dt.timedelta(1))).collect()
    assert (row.day, row.errors, row.usual_errors) == (day, 477, 84.0)
    assert (row.attributes, row["values"], row.n_servers) == (["rack", "dimm_vendor"], ["r1", None], 2)
    assert row.explained_share == pytest.approx(400 / 393)
    assert surges.explain_error_surge(Fleet(spark, usual), start=str(day - dt.timedelta(1))).count() == 0
