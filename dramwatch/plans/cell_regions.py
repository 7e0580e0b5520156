"""Connected damaged regions within memory banks.

Cells are clustered by density on a grid whose boxes are as wide as a neighbourhood, so
all cells of one box are neighbours.  Full boxes need no comparison inside, and two boxes
are linked through their outermost cells.  The boxes of a bank are limited by its number
of rows and columns, however many errors it logs; only they are gathered to be connected.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramwatch.session import run_dir
from dramwatch.sources.sinks import read_written, write_table

BANK = ["server_id", "dimm_slot", "rank_id", "bank_id"]
_BOX = ["_r", "_c"]


def _around(cells: DataFrame) -> DataFrame:
    """Each cell once for its own box and each of the eight around it."""
    steps = F.sequence(F.lit(-1), F.lit(1))
    return (cells.withColumn("_dr", F.explode(steps)).withColumn("_dc", F.explode(steps))
            .withColumns({"_r": F.col("_r") + F.col("_dr"), "_c": F.col("_c") + F.col("_dc")}).drop("_dr", "_dc"))


def _links(core: DataFrame, row_reach: int, col_reach: int) -> DataFrame:
    """Pairs of neighbouring boxes with neighbouring core cells, and each box with itself."""
    rows = core.groupBy(*BANK, *_BOX, "row_addr").agg(F.min("col_addr").alias("first"), F.max("col_addr").alias("last"))
    cols = core.groupBy(*BANK, *_BOX, "col_addr").agg(F.min("row_addr").alias("first"), F.max("row_addr").alias("last"))
    own = core.select(*BANK, *_BOX, F.col("_r").alias("_to_r"), F.col("_c").alias("_to_c")).distinct()
    out = own
    # Below, to the right, and both diagonals: the other directions are the same pairs.
    for lines, line, dr, dc in ((cols, "col_addr", 1, 0), (rows, "row_addr", 0, 1), (rows, "row_addr", 1, 1),
                                (rows, "row_addr", 1, -1)):
        far, near = ("first", "last") if dc == -1 else ("last", "first")
        line_reach, reach = (col_reach, row_reach) if line == "col_addr" else (row_reach, col_reach)
        there = lines.select(*BANK, (F.col("_r") - dr).alias("_r"), (F.col("_c") - dc).alias("_c"),
                             F.col(line).alias("_line"), F.col(near).alias("_near"))
        close = ((F.abs(F.col("_line") - F.col(line)) <= line_reach) & (F.abs(F.col("_near") - F.col(far)) <= reach))
        out = out.unionByName(lines.join(there, [*BANK, *_BOX]).filter(close).select(
            *BANK, *_BOX, (F.col("_r") + dr).alias("_to_r"), (F.col("_c") + dc).alias("_to_c")).distinct())
    return out


def _connected(links: pd.DataFrame) -> pd.DataFrame:
    """The region of every box of a bank, named by its first box."""
    root: dict[tuple[int, int], tuple[int, int]] = {}

    def find(box):
        while root.setdefault(box, box) != box:
            root[box] = box = root[root[box]]
        return box

    for r, c, to_r, to_c in links[["_r", "_c", "_to_r", "_to_c"]].itertuples(index=False):
        first, second = sorted((find((r, c)), find((to_r, to_c))))
        root[second] = first
    boxes = [(*box, "{}:{}".format(*find(box))) for box in list(root)]
    out = pd.DataFrame(boxes, columns=["_r", "_c", "region"])
    for i, key in enumerate(BANK):
        out.insert(i, key, links[key].iloc[0])
    return out


def faulty_cell_regions(ce: DataFrame, row_reach: int = 512, col_reach: int = 8, min_cells: int = 3) -> DataFrame:
    """One row per damaged region: its first core cell, extent, cells, errors and first error.

    Two cells of a bank are neighbours if their rows and columns are within reach; a cell
    with at least ``min_cells`` neighbours, itself included, is a core cell.  Core cells
    linked by chains of neighbours form a region, together with all their neighbours.  A
    cell at the edge of two regions belongs to both.  Errors without a column are left out.
    """
    cells = (ce.filter(F.col("col_addr").isNotNull()).groupBy(*BANK, "row_addr", "col_addr")
             .agg(F.sum("error_count").alias("errors"), F.min("collect_time").alias("first_seen"))
             .withColumns({"_r": F.floor(F.col("row_addr") / (row_reach + 1)),
                           "_c": F.floor(F.col("col_addr") / (col_reach + 1))}))
    full = (cells.groupBy(*BANK, *_BOX).agg((F.count(F.lit(1)) >= min_cells).alias("_full")))
    cells = cells.join(full, [*BANK, *_BOX])
    # A box holds a limited number of cells, so those outside full boxes have few neighbours.
    address = F.struct("row_addr", "col_addr")
    single = _around(cells.filter(~F.col("_full")).withColumn("_cell", address)).select(*BANK, *_BOX, "_cell")
    near = ((F.abs(F.col("_cell.row_addr") - F.col("row_addr")) <= row_reach)
            & (F.abs(F.col("_cell.col_addr") - F.col("col_addr")) <= col_reach))
    busy = (single.join(cells, [*BANK, *_BOX]).filter(near).groupBy(*BANK, "_cell")
            .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_cells)
            .select(*BANK, "_cell.*", F.lit(True).alias("_busy")))
    cells = (cells.join(busy, [*BANK, "row_addr", "col_addr"], "left")
             .withColumn("_core", F.col("_full") | F.coalesce("_busy", F.lit(False))))
    # Stored, as all that follows starts from here.
    path = run_dir(ce.sparkSession, "cell_regions")
    write_table(cells, path)
    cells = read_written(cells, path)
    core = cells.filter("_core")
    regions = _links(core, row_reach, col_reach).groupBy(*BANK).applyInPandas(
        _connected, core.select(*BANK, *_BOX).withColumn("region", F.lit("")).schema)

    measures = ["row_addr", "col_addr", "errors", "first_seen"]
    inside = core.join(regions, [*BANK, *_BOX]).select(*BANK, "region", "_core", *measures)
    edge = (_around(cells.filter(~F.col("_core")).withColumn("_cell", F.struct(*measures)))
            .select(*BANK, *_BOX, "_cell")
            .join(core.join(regions, [*BANK, *_BOX]).select(*BANK, *_BOX, "region", "row_addr", "col_addr"), [*BANK, *_BOX])
            .filter(near).select(*BANK, "region", F.lit(False).alias("_core"), "_cell.*").distinct())
    first = F.min(F.when(F.col("_core"), address))
    return (inside.unionByName(edge).groupBy(*BANK, "region")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_cells"), F.min("row_addr").alias("row_from"),
                 F.max("row_addr").alias("row_to"), F.min("col_addr").alias("col_from"), F.max("col_addr").alias("col_to"),
                 F.sum("errors").alias("errors"), F.min("first_seen").alias("first_seen"))
            .select(*BANK, F.col("_first.row_addr").alias("core_row"), F.col("_first.col_addr").alias("core_col"),
                    "n_cells", "row_from", "row_to", "col_from", "col_to", "errors", "first_seen"))
