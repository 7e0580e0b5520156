"""Damaged regions against direct density clustering of every bank."""

import datetime as dt
import random

import pytest

from dramwatch import jobs
from dramwatch.plans import cell_regions
from dramwatch.plans.fleet import FleetData

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def direct_regions(rows, row_reach, col_reach, min_cells):
    banks = {}
    for *bank, row, col, errors, t in rows:
        if col is not None:
            own = banks.setdefault(tuple(bank), {})
            n, first = own.get((row, col), (0, t))
            own[row, col] = n + errors, min(t, first)
    out = []
    for bank, cells in banks.items():
        near = {a: [b for b in cells if abs(a[0] - b[0]) <= row_reach and abs(a[1] - b[1]) <= col_reach] for a in cells}
        left = sorted(a for a in cells if len(near[a]) >= min_cells)
        core = set(left)
        while left:
            first, work, region = left[0], [left[0]], set()
            while work:
                cell = work.pop()
                if cell not in region:
                    region.add(cell)
                    if cell in core:
                        work += near[cell]
            left = [c for c in left if c not in region]
            r, c = zip(*region)
            out.append((*bank, *first, len(region), min(r), max(r), min(c), max(c),
                        sum(cells[x][0] for x in region), min(cells[x][1] for x in region)))
    return sorted(out)


def as_rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("reach", [(3, 1, 3), (2, 2, 4), (0, 5, 2), (4, 4, 1)])
def test_equals_direct_clustering(spark, reach):
    rng = random.Random(sum(reach))
    rows = [(1, 0, 0, bank, rng.randrange(40), rng.choice([None, *range(15)]), rng.randrange(1, 5), START + dt.timedelta(hours=i))
            for bank, n in enumerate((5, 40, 90, 200)) for i in range(n)]
    ce = spark.createDataFrame(rows, "server_id long, dimm_slot int, rank_id int, bank_id int, row_addr int, col_addr int, "
                                     "error_count int, collect_time timestamp")
    wanted = direct_regions([tuple(r) for r in ce.collect()], *reach)
    assert as_rows(cell_regions.faulty_cell_regions(ce, *reach)) == wanted and wanted
    assert cell_regions.faulty_cell_regions(ce.limit(0)).count() == 0


def test_fleet_regions(spark, root001):
    ce = FleetData(spark, root001).ce.select(*cell_regions.BANK, "row_addr", "col_addr", "error_count", "collect_time")
    wanted = direct_regions([tuple(r) for r in ce.collect()], 512, 8, 3)
    assert as_rows(jobs.faulty_cell_regions(spark, root001)) == wanted and wanted
