from pyspark.sql import functions as F

from dramwatch.plans import cell_sketches
from dramwatch.plans.fleet import FleetData
from dramwatch.plans.reliability import CELL

PERIODS = cell_sketches.PERIODS + [("2025-01-20", "2025-02-10"), ("2030-01-01", "2030-02-01")]


def test_any_period_from_summaries(spark, root01, tmp_path):
    data, path = FleetData(spark, root01), str(tmp_path / "cells")
    cell_sketches.store_daily_cells(data, path)
    cell_sketches.store_daily_cells(FleetData(spark, root01, "2025-02-01 00:00:00", "2025-02-02 23:59:59.999999"), path)
    got = {(r.server_id, str(r.period_start), str(r.period_end)): r
           for r in cell_sketches.distinct_cells(spark, path, PERIODS).collect()}
    rows = data.ce.filter("col_addr is not null").select("server_id", "event_date", F.struct(*CELL).alias("c")).toPandas()
    wanted = {}
    for a, b in PERIODS:
        own = rows[(rows.event_date.astype(str) >= a) & (rows.event_date.astype(str) < b)]
        for server, part in own.groupby("server_id"):
            wanted[server, a, b] = len(part), len(set(map(tuple, part.c)))
    assert got.keys() == wanted.keys()
    for key, (records, cells) in wanted.items():
        assert got[key].records == records
        assert abs(got[key].approx_cells - cells) <= (2 if cells < 40 else 0.05 * cells)
