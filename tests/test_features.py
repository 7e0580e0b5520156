import pytest
from comparison import assert_same_rows
from pyspark.sql import functions as F

from dramwatch import jobs
from dramwatch.operators.trailing import spread_to_cutoffs, trailing_distinct_counts
from dramwatch.plans import features


@pytest.mark.parametrize("name,sql", [
    ("sample_grid", features.SAMPLE_GRID_SQL),
    ("trailing_ce_counts", features.TRAILING_CE_COUNTS_SQL),
    ("ce_anomaly_scores", features.CE_ANOMALY_SCORES_SQL),
    ("ce_interarrival_features", features.CE_INTERARRIVAL_FEATURES_SQL),
    ("dimm_address_features", features.DIMM_ADDRESS_FEATURES_SQL),
])
def test_feature_matches_sql(spark, root01, name, sql):
    df = getattr(jobs, name)(spark, root01)
    assert_same_rows(df, root01, sql)


def test_grid_is_not_taken_for_small(spark, capsys):
    """300 servers have 27,000 samples: too many to broadcast below 50 KB."""
    servers = spark.range(300).select(
        F.col("id").alias("server_id"), F.timestamp_seconds(F.col("id")).alias("online_at"),
        F.lit(None).cast("timestamp").alias("retired_at"))
    grid = features.grid_days(servers)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "50k")
    try:
        grid.join(grid.withColumn("n", F.lit(1)), features.KEY).explain()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert grid.count() == 300 * 90


def test_copies_for_cutoffs_are_grouped_where_they_are(spark, capsys):
    """The rows of a server meet before they are copied, so only the originals are shuffled."""
    daily = spark.range(40).select((F.col("id") % 4).alias("server_id"), (F.col("id") % 10).alias("_day"))
    week = spread_to_cutoffs(daily, "_day", 7, keys=["server_id"]).groupBy(*features.KEY).count()
    assert week.agg(F.sum("count")).first()[0] == 40 * 7
    week.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_distinct_items_per_level_in_one_row(spark):
    items = spark.createDataFrame(
        [(1, "bank", 5, 10), (1, "bank", 5, 10), (1, "bank", 5, 12), (1, "bank", 6, 12), (1, "row", 5, 11)],
        "server_id long, level string, item int, day long")
    cutoffs = spark.createDataFrame([(1, d) for d in (9, 10, 12, 14, 15)] + [(2, 10)],
                                    "server_id long, cutoff_day long")
    found = trailing_distinct_counts(items, ["server_id"], "level", "item", "day", 3, ["bank", "row"], cutoffs)
    assert sorted(found.select(*features.KEY, "bank", "row").collect()) == [
        (1, 9, 0, 0), (1, 10, 1, 0), (1, 12, 2, 1), (1, 14, 2, 0), (1, 15, 0, 0), (2, 10, 0, 0)]
