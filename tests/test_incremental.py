from dramwatch.plans import features, incremental
from dramwatch.plans.fleet import FleetData


def _rows(df):
    return sorted(tuple((v is None, v) for v in r) for r in df.collect())


def test_merge_equals_rebuild_and_repeats_as_no_op(spark, root001, tmp_path):
    path = str(tmp_path / "features")
    t, t2 = "2025-02-10 00:00:00", "2025-03-05 00:00:00"
    incremental.build_feature_table(spark, root001, path, t)
    # Asked to start too late, it still takes in what arrived since the table was built.
    changed = incremental.merge_late_rows(spark, root001, path, "2025-03-01 00:00:00", t2)
    assert changed > 0
    got = incremental.read_feature_table(spark, path)
    data = FleetData(spark, root001, arrived_until=t2)
    want = features.with_cutoff(features.feature_table(data, features.grid_for(data)))
    assert _rows(got.select(*want.columns)) == _rows(want)
    assert incremental.merge_late_rows(spark, root001, path, t, t2) == 0
    assert _rows(incremental.read_feature_table(spark, path).select(*want.columns)) == _rows(want)
