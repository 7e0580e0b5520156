"""Hand-built tables with odd rows, checked against hand-computed results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dramwatch import jobs
from dramwatch.sources import schemas

T = dt.datetime


@pytest.fixture(scope="module")
def tiny_root(spark, tmp_path_factory):
    # Made-up fleet: two servers, a handful of corrected errors and readings.
    root = str(tmp_path_factory.mktemp("tiny"))
    servers = [(1, "SNAAAAAAAAAAAAA", "host-a", "oem_a", "mv_1", "x86", "s1", "s1-r001", 16, 32,
                T(2024, 1, 1), None, ["db"]),
               (2, "SNBBBBBBBBBBBBB", "host-b", "oem_b", None, "x86", None, "s1-r002", 8, 64,
                T(2024, 6, 1), T(2025, 1, 20), None)]
    ce = [
        # server 1: rows exactly one 6-hour gap apart share a burst
        ("SNAAAAAAAAAAAAA", 1, 0, 1, 10, 5, 1, 2, T(2025, 1, 5, 0, 0), T(2025, 1, 5, 0, 1)),
        ("snaaaaaaaaaaaaa ", 1, 0, 1, 10, 5, 1, 3, T(2025, 1, 5, 6, 0), T(2025, 1, 5, 6, 1)),
        # an exact copy of the row above (lower-cased serial with a space)
        ("snaaaaaaaaaaaaa ", 1, 0, 1, 10, 5, 1, 3, T(2025, 1, 5, 6, 0), T(2025, 1, 5, 6, 1)),
        # more than 6 hours later: a new burst; null column address
        ("SNAAAAAAAAAAAAA", 2, 1, 3, 11, None, None, 4, T(2025, 1, 5, 12, 0, 1),
         T(2025, 1, 5, 12, 2)),
        # exactly 24 hours before the 2025-01-06 cutoff: outside its 24h window
        ("SNAAAAAAAAAAAAA", 2, 1, 3, 12, 7, None, 1, T(2025, 1, 5, 0, 0, 0),
         T(2025, 1, 5, 0, 3)),
        # at the cutoff itself: inside
        ("SNAAAAAAAAAAAAA", 3, 0, 0, 1, 1, 1, 5, T(2025, 1, 6, 0, 0), T(2025, 1, 6, 0, 1)),
        # bad rows: clock reset, unknown serial, zero count
        ("SNAAAAAAAAAAAAA", 1, 0, 1, 10, 5, 1, 1, T(2000, 1, 3), T(2025, 1, 5)),
        ("SNZZZZZZZZZZZZZ", 1, 0, 1, 10, 5, 1, 1, T(2025, 1, 5), T(2025, 1, 5)),
        ("SNBBBBBBBBBBBBB", 1, 0, 1, 10, 5, 1, 0, T(2025, 1, 5), T(2025, 1, 5)),
    ]
    readings = [(1, "dimm_temp", T(2025, 1, 5, h), 40.0) for h in range(0, 24, 4)] + \
        [(1, "dimm_temp", T(2025, 1, 5, 1), -999.0), (2, "dimm_temp", T(2025, 1, 5, 2), None)]
    # one event of each kind a week before the 2025-01-12 cutoff (out) and just after that (in)
    edge = [T(2025, 1, 5), T(2025, 1, 5, 0, 0, 1)]
    mce = [(i, "SNAAAAAAAAAAAAA", t, "MEM_RD_UE", 7, "0xB200000000000000", 0, None, 1, t)
           for i, t in enumerate(edge)]
    kernel = [(i, "host-a", None, t, "kern", 2, "EDAC MC0: 1 UE memory read error on DIMM0", t)
              for i, t in enumerate(edge)]
    sel = [(i, 1, t, '{"ts": "%sZ", "type": "Memory", "event": "Correctable ECC logging limit reached"%s}'
            % (t.isoformat(), asserted))
           for i, (t, asserted) in enumerate([(edge[0], ""), (edge[1], ""), (edge[1], ', "asserted": false')])]
    tables = {"servers": servers, "ce_addresses": ce, "sensor_readings": readings,
              "error_codes": [("MEM_RD_CE", "memory", "corrected", 7, "read"),
                              ("MEM_RD_UE", "memory", "uncorrected", 7, "read")],
              "mce_records": mce, "kernel_lines": kernel, "sel_records": sel, "repair_tickets": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name]) \
            .write.parquet(f"{root}/{name}.parquet")
    return root


def test_cleaning_rules(spark, tiny_root):
    clean = jobs.ingest_ce_addresses(spark, tiny_root)
    assert clean.count() == 5
    assert {r["serial_number"] for r in clean.collect()} == {"SNAAAAAAAAAAAAA"}


def test_bursts_keep_exact_gap_together(spark, tiny_root):
    bursts = sorted((r["burst_no"], r["records"], r["errors"])
                    for r in jobs.ce_bursts(spark, tiny_root).collect())
    assert bursts == [(1, 3, 6), (2, 1, 4), (3, 1, 5)]


def test_trailing_window_edges(spark, tiny_root):
    row = (jobs.trailing_ce_counts(spark, tiny_root)
           .filter((F.col("server_id") == 1) & (F.col("cutoff") == T(2025, 1, 6))).first())
    assert (row["records_1h"], row["errors_1h"]) == (1, 5)
    assert (row["records_24h"], row["errors_24h"]) == (3, 12)
    assert (row["records_7d"], row["errors_7d"]) == (5, 15)


def test_flat_temperature_has_no_correlation(spark, tiny_root):
    rows = jobs.temperature_error_correlation(spark, tiny_root).collect()
    assert len(rows) == 1 and rows[0]["corr"] is None and rows[0]["mean_temp"] == 40.0


def test_retired_server_leaves_the_grid(spark, tiny_root):
    # Retired exactly at midnight 2025-01-20: in service needs retired_at > cutoff,
    # so the last sample is the cutoff before.
    grid = jobs.sample_grid(spark, tiny_root).filter(F.col("server_id") == 2)
    assert grid.agg(F.max("cutoff")).first()[0] == T(2025, 1, 19)


def test_features_from_every_source(spark, tiny_root):
    table = jobs.daily_feature_table(spark, tiny_root).filter(F.col("server_id") == 1)
    rows = {r["cutoff"]: r for r in table.collect()}
    events = ("mem_ue_7d", "kernel_ue_7d", "sel_ecc_limit_7d")
    assert [[rows[T(2025, 1, d)][c] for c in events] for d in (4, 5, 11, 12, 13)] == [
        [0] * 3, [1] * 3, [2] * 3, [1] * 3, [0] * 3]
    assert [rows[T(2025, 1, d)]["mean_dimm_temp_24h"] for d in (5, 6, 7)] == [40.0, 40.0, None]
    assert rows[T(2025, 1, 6)]["age_days"] == 371


def test_rerun_replaces_only_its_dates(spark, tiny_root, tmp_path):
    out = str(tmp_path / "features")
    whole = jobs.daily_feature_table(spark, tiny_root, out=out).collect()
    day = "2025-01-06 00:00:00"

    def files():
        return {p.parent.name: p.name for p in (tmp_path / "features").glob("*/*.parquet")}
    before = files()
    again = jobs.daily_feature_table(spark, tiny_root, day, "2025-01-07 00:00:00", out).collect()
    assert sorted(map(str, again)) == sorted(map(str, whole))
    after = files()
    assert {d for d in before if before[d] != after[d]} == {"cutoff_date=2025-01-06", "cutoff_date=2025-01-07"}


def test_temperature_of_the_day_before_each_cutoff(spark, tiny_root):
    stats = {(r["server_id"], r["cutoff"]): r for r in jobs.sensor_window_stats(spark, tiny_root).collect()}
    # The midnight reading belongs to the window that it ends.
    assert [stats[1, T(2025, 1, d)]["n_readings"] for d in (4, 5, 6, 7)] == [0, 1, 5, 0]
    one, five, none = (stats[1, T(2025, 1, d)] for d in (5, 6, 7))
    assert (one["std_temp"], five["std_temp"], five["last_temp"], none["mean_temp"]) == (None, 0.0, 40.0, None)
    assert stats[2, T(2025, 1, 6)]["n_readings"] == 0   # reports, but never a valid value


def test_profiles_leave_out_cleared_events(spark, tiny_root):
    profiles = {r["server_id"]: r for r in jobs.server_error_profiles(spark, tiny_root).collect()}
    assert (profiles[1]["ce_records"], profiles[1]["ce_errors"], profiles[1]["ce_dimms"]) == (5, 15, 3)
    assert (profiles[1]["mce_memory_ue"], profiles[1]["kernel_ue"], profiles[1]["sel_ecc_limit"]) == (2, 2, 2)
    assert profiles[2]["ce_records"] == profiles[2]["sel_memory"] == 0
