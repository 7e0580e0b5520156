"""Comparing Spark results with DuckDB queries over the same test tables."""

from __future__ import annotations

import math
import os


def data_root(scale: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


TABLES = ["servers", "error_codes", "ce_addresses", "mce_records", "kernel_lines",
          "sel_records", "sensor_readings", "repair_tickets"]


def duckdb_result(root: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    import datetime as dt
    import numpy as np
    import pandas as pd
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.bool_,)):
        return bool(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _same(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_pandas(pdf, columns):
    return [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False)]


def assert_same_rows(spark_df, root: str, sql: str, key=None, rel=1e-9):
    """Compare a Spark result with a DuckDB query, ignoring row order."""
    columns = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    names, raw = duckdb_result(root, sql)
    assert names == columns, (names, columns)
    want = [tuple(_norm(v) for v in r) for r in raw]
    assert len(got) == len(want), (len(got), len(want))
    sort_key = (lambda r: tuple((x is None, str(x)) for x in r))
    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert _same(g, w, rel), (g, w)
