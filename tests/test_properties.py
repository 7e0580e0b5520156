"""Properties of jobs whose results have no single reference SQL."""

import datetime as dt

from pyspark.sql import functions as F

from dramwatch import jobs
from dramwatch.plans import alerts, features
from dramwatch.plans.fleet import FleetData


def test_feature_table_agrees_with_its_parts(spark, root001):
    data = FleetData(spark, root001)
    grid = features.grid_for(data)
    table = features.feature_table(data, grid)
    parts = features.trailing_ce_counts(data.ce, grid).join(
        features.dimm_address_features(data.ce, grid), features.KEY)
    cols = features.TRAILING_COLUMNS + ["n_dimms", "n_cells"]
    a = sorted(tuple(r) for r in table.select(*features.KEY, *cols).collect())
    b = sorted(tuple(r) for r in parts.select(*features.KEY, *cols).collect())
    assert a == b
    assert table.count() == grid.count()


def test_later_events_never_change_a_sample(spark, root001):
    """Cutting the logs just after a cutoff leaves that cutoff's features alone."""
    cutoff = "2025-02-01 00:00:00"
    full = FleetData(spark, root001)
    cut = FleetData(spark, root001, until=cutoff)
    grid = features.grid_days(full.servers, cutoff, cutoff)
    a = sorted(tuple(r) for r in features.feature_table(full, grid).collect())
    b = sorted(tuple(r) for r in features.feature_table(cut, grid).collect())
    assert a == b


def test_training_split_never_looks_past_split(spark, root001):
    ts = jobs.training_set(spark, root001)
    split = dt.datetime(2025, 3, 1)
    rows = ts.select("cutoff", "split").collect()
    assert rows
    for r in rows:
        if r["split"] == "train":
            assert r["cutoff"] + dt.timedelta(days=7) <= split
        else:
            assert r["cutoff"] >= split


def _brute_force_alerts(samples, days):
    out = []
    for server in sorted({s for s, _ in samples}):
        last = None
        for d in sorted(d for s, d in samples if s == server):
            if last is None or d - last >= days:
                out.append((server, d))
                last = d
    return out


def test_rule_alert_suppression_matches_brute_force(spark):
    # Made-up feature rows: tripped samples on several servers, odd spacings.
    tripped = [(1, d) for d in [0, 1, 6, 7, 8, 13, 14, 30]] + [(2, d) for d in [3, 10, 11, 17]] \
        + [(3, 5)]
    quiet = [(1, 2), (2, 4), (4, 9)]
    rows = [(s, d, 20, 0, 0, 0) for s, d in tripped] + [(s, d, 0, 0, 0, 0) for s, d in quiet]
    df = spark.createDataFrame(rows, "server_id long, cutoff_day long, records_24h long, "
                                     "mem_ue_7d long, kernel_ue_7d long, sel_ecc_limit_7d long")
    got = sorted((r["server_id"], r["cutoff_day"])
                 for r in alerts.rule_based_alerts(df).collect())
    assert got == _brute_force_alerts(tripped, 7)


def test_approx_distinct_cells_within_bound(spark, root01):
    data = FleetData(spark, root01)
    approx = jobs.approx_distinct_cells(spark, root01)
    exact = (data.ce.filter(F.col("col_addr").isNotNull())
             .groupBy("server_id")
             .agg(F.countDistinct("dimm_slot", "rank_id", "bank_id", "row_addr", "col_addr")
                  .alias("exact")))
    for r in approx.join(exact, "server_id").collect():
        e, a = r["exact"], r["approx_cells"]
        assert abs(a - e) <= (2 if e < 40 else 0.05 * e), (e, a)


def test_approx_lag_quantiles_within_rank_bound(spark, root01):
    approx = {(r["source"], r["arrival_date"]): r
              for r in jobs.approx_lag_quantiles(spark, root01).collect()}
    from dramwatch.plans import reports
    lags = reports.lag_rows(FleetData(spark, root01)).collect()
    groups = {}
    for r in lags:
        groups.setdefault((r["source"], r["arrival_date"]), []).append(r["lag"])
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = approx[key]
        assert row["n"] == n and row["max"] == values[-1]
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            lo = values[max(0, int(-(-max(q - 0.01, 0) * n // 1)) - 1)]
            hi = values[min(n - 1, int(-(-min(q + 0.01, 1) * n // 1)) - 1)]
            assert lo <= row[name] <= hi, (key, name)


def test_approx_distinct_cells_uses_growing_sketches(spark, root001, capsys):
    """Sketches of full size for every server would need gigabytes in a large fleet."""
    jobs.approx_distinct_cells(spark, root001).explain()
    assert "hll_sketch_agg" in capsys.readouterr().out
