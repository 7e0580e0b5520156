from comparison import assert_same_rows

from dramwatch import jobs
from dramwatch.plans import daily_counts


def test_ce_daily_counts_matches_sql(spark, root01):
    df = jobs.ce_daily_counts(spark, root01)
    assert df.columns == ["server_id", "event_date", "records", "errors", "dimms",
                          "first_time", "last_time"]
    assert_same_rows(df, root01, daily_counts.CE_DAILY_COUNTS_SQL)
