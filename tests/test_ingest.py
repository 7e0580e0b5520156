import os

import pytest
from pyspark.sql import functions as F
from dramwatch.plans.fleet import FleetData


def test_quarantine_holds_every_rejected_row(spark, root01):
    data = FleetData(spark, root01)
    raw = data.raw("ce_addresses").count()
    rejected = data.ce_quarantine.count()
    assert data.ce.count() <= raw - rejected
    reasons = {r["reason"] for r in data.ce_quarantine.select("reason").distinct().collect()}
    assert reasons <= {"unknown_server", "clock_reset", "bad_error_count"}
    bad = data.mce_quarantine.groupBy("reason").count().collect()
    assert {r["reason"] for r in bad} <= {"unknown_server", "clock_reset", "malformed_status"}
    sel_bad = data.sel_quarantine.groupBy("reason").count().collect()
    assert {r["reason"] for r in sel_bad} <= {
        "empty_body", "invalid_json", "missing_ts", "unreadable_ts", "unknown_server"}
    assert sum(r["count"] for r in sel_bad) > 0


def test_clean_result_ignores_arrival_order(spark, root001):
    data = FleetData(spark, root001)
    raw = data.raw("ce_addresses")
    from dramwatch.sources.ingest import clean_ce
    shuffled, _ = clean_ce(raw.repartition(7, F.rand(3)), data.servers)
    def key(r):
        return tuple((v is None, v) for v in r)
    a = sorted((tuple(r) for r in data.ce.collect()), key=key)
    b = sorted((tuple(r) for r in shuffled.collect()), key=key)
    assert a == b
