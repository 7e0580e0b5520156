"""Point-in-time features at daily cutoffs.

A sample is a (server, cutoff) pair where the cutoff is a UTC midnight and
the server is in service.  Features of a sample only read events in windows
``(cutoff - L, cutoff]``, so events after a cutoff never change it.

Internally samples are keyed by (server_id, cutoff_day) where cutoff_day is
the cutoff's day number since the epoch; events are reduced to per-(server,
cutoff-day) partial aggregates first (see ``operators.trailing``), which
keeps each feature at one or two small shuffles whatever the skew of the
raw logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dramwatch.functions.timecols import (
    US_PER_DAY, US_PER_HOUR, US_PER_MINUTE, US_PER_SECOND, cutoff_bucket,
    day_to_timestamp, floor_div, micros)
from dramwatch.operators.trailing import spread_to_cutoffs, trailing_distinct_counts
from dramwatch.oracle_sql import CLEAN_CE
from dramwatch.plans.daily_counts import SEL_ECC_LIMIT
from dramwatch.plans.fleet import GRID_END, GRID_START, FleetData

KEY = ["server_id", "cutoff_day"]

TRAILING_COLUMNS = ["records_1h", "errors_1h", "records_6h", "errors_6h", "records_24h",
                    "errors_24h", "records_7d", "errors_7d"]
INTERARRIVAL_COLUMNS = ["n_times", "min_gap_s", "mean_gap_s", "max_gap_s", "last_gap_s"]
ADDRESS_COLUMNS = ["n_dimms", "n_banks", "n_rows", "n_cols", "n_cells", "top_dimm_share",
                   "dimm_entropy"]
FEATURE_COLUMNS = (TRAILING_COLUMNS + INTERARRIVAL_COLUMNS + ADDRESS_COLUMNS
                   + ["mem_ue_7d", "kernel_ue_7d", "sel_ecc_limit_7d", "mean_dimm_temp_24h",
                      "manufacturer", "dimm_vendor", "platform", "dimm_count", "age_days"])


def day_index(ts: str) -> F.Column:
    """Day number of the first UTC midnight at or after ``ts``."""
    return cutoff_bucket(ts, US_PER_DAY)


def _day_literal(ts: str) -> int:
    import datetime as dt
    t = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp()) // 86400


def grid_days(servers: DataFrame, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    """(server_id, cutoff_day) for every in-service server at every cutoff.

    In service at cutoff c: online_at <= c and (retired_at null or > c).
    Servers are joined with the days instead of exploded into them: Spark takes
    exploded rows to be no larger than the server table, and would send the grid
    of a large fleet through the driver to broadcast it.
    """
    start_day, end_day = _day_literal(start), _day_literal(end)
    first = F.greatest(day_index("online_at"), F.lit(start_day))
    last_in_service = floor_div(micros("retired_at") - F.lit(1), US_PER_DAY)
    last = F.least(F.coalesce(last_in_service, F.lit(end_day)), F.lit(end_day))
    days = servers.sparkSession.range(start_day, end_day + 1).withColumnRenamed("id", "cutoff_day")
    return (servers.select("server_id", first.alias("_first"), last.alias("_last"))
            .join(F.broadcast(days), F.col("cutoff_day").between(F.col("_first"), F.col("_last")))
            .select(*KEY))


def with_cutoff(df: DataFrame) -> DataFrame:
    """Replace cutoff_day by the cutoff timestamp (and keep column order)."""
    cols = [c for c in df.columns if c not in ("server_id", "cutoff_day")]
    return df.select("server_id", day_to_timestamp(F.col("cutoff_day")).alias("cutoff"), *cols)


def sample_grid(servers: DataFrame, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    g = grid_days(servers, start, end)
    return g.select("server_id", day_to_timestamp(F.col("cutoff_day")).alias("cutoff"),
                    F.date_from_unix_date(F.col("cutoff_day").cast("int")).alias("cutoff_date"))


def _in_range(df: DataFrame, grid: DataFrame) -> DataFrame:
    """Only the keys of the grid; a left join from the grid keeps every sample."""
    return grid.join(df, KEY, "left")


def _zero(cols):
    return {c: 0 for c in cols}


def _back_us(time_col: str) -> F.Column:
    """Microseconds from the event to the end of its cutoff day, in [0, 1 day)."""
    return day_index(time_col) * F.lit(US_PER_DAY) - micros(time_col)


def trailing_ce_counts(ce: DataFrame, grid: DataFrame) -> DataFrame:
    """Records and errors in the trailing 1h, 6h, 24h and 7d of each sample."""
    back = _back_us("collect_time")
    ec = F.col("error_count")
    daily = (ce.withColumn("_day", day_index("collect_time"))
             .groupBy("server_id", "_day")
             .agg(F.count_if(back < US_PER_HOUR).alias("r1"),
                  F.sum(F.when(back < US_PER_HOUR, ec)).alias("e1"),
                  F.count_if(back < 6 * US_PER_HOUR).alias("r6"),
                  F.sum(F.when(back < 6 * US_PER_HOUR, ec)).alias("e6"),
                  F.count(F.lit(1)).alias("r24"),
                  F.sum(ec).alias("e24")))
    today = F.col("_offset") == 0
    spread = (spread_to_cutoffs(daily, "_day", 7, keys=["server_id"])
              .groupBy("server_id", "cutoff_day")
              .agg(F.sum(F.when(today, F.col("r1"))).alias("records_1h"),
                   F.sum(F.when(today, F.col("e1"))).alias("errors_1h"),
                   F.sum(F.when(today, F.col("r6"))).alias("records_6h"),
                   F.sum(F.when(today, F.col("e6"))).alias("errors_6h"),
                   F.sum(F.when(today, F.col("r24"))).alias("records_24h"),
                   F.sum(F.when(today, F.col("e24"))).alias("errors_24h"),
                   F.sum("r24").alias("records_7d"),
                   F.sum("e24").alias("errors_7d")))
    out = _in_range(spread, grid).fillna(_zero(TRAILING_COLUMNS))
    return out.select(*KEY, *[F.col(c).cast("long").alias(c) for c in TRAILING_COLUMNS])


def ce_anomaly_scores(ce: DataFrame, grid: DataFrame, history_days: int = 14) -> DataFrame:
    """Each sample's 24h error count against the same server's earlier samples."""
    x = trailing_ce_counts(ce, grid).select(*KEY, F.col("errors_24h").alias("errors"))
    w = Window.partitionBy("server_id").orderBy("cutoff_day").rangeBetween(-history_days, -1)
    std = F.stddev_samp("errors").over(w)
    scored = (x.withColumn("n_history", F.count("errors").over(w).cast("int"))
              .withColumn("mean_14d", F.avg("errors").over(w))
              .withColumn("std_14d", std))
    z = F.when(F.col("std_14d").isNull() | (F.col("std_14d") == 0), F.lit(None)) \
        .otherwise((F.col("errors") - F.col("mean_14d")) / F.col("std_14d"))
    return scored.withColumn("z", z.cast("double")).select(
        *KEY, "errors", "n_history", "mean_14d", "std_14d", "z")


def ce_interarrival_features(ce: DataFrame, grid: DataFrame, window_days: int = 7) -> DataFrame:
    """Gaps between distinct error times in the trailing week of each sample.

    Gaps are found inside (server, minute) pieces, stitched across minutes per
    day and across days per window, so no step sorts a server's whole log.
    """
    times = ce.select("server_id", micros("collect_time").alias("_t")).distinct()
    times = times.withColumn("_minute", floor_div(F.col("_t") - F.lit(1), US_PER_MINUTE) + F.lit(1))
    wm = Window.partitionBy("server_id", "_minute").orderBy("_t")
    inner = times.withColumn("_gap", F.col("_t") - F.lag("_t").over(wm))
    minutes = (inner.groupBy("server_id", "_minute")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first"),
                  F.max("_t").alias("_last"), F.min("_gap").alias("_min_gap"),
                  F.max("_gap").alias("_max_gap"))
             .withColumn("_day", floor_div(F.col("_minute") - F.lit(1), US_PER_DAY // US_PER_MINUTE) + F.lit(1)))
    wd = Window.partitionBy("server_id").orderBy("_minute")
    minutes = (minutes.withColumn("_prev_last", F.lag("_last").over(wd))
             .withColumn("_prev_day", F.lag("_day").over(wd)))
    same_day_gap = F.when(F.col("_prev_day") == F.col("_day"),
                          F.col("_first") - F.col("_prev_last"))
    days = (minutes.groupBy("server_id", "_day")
            .agg(F.sum("_n").alias("_n"), F.min("_first").alias("_first"),
                 F.max("_last").alias("_last"),
                 F.min(F.least("_min_gap", same_day_gap)).alias("_min_gap"),
                 F.max(F.greatest("_max_gap", same_day_gap)).alias("_max_gap")))
    wdd = Window.partitionBy("server_id").orderBy("_day")
    days = (days.withColumn("_cross", F.col("_first") - F.lag("_last").over(wdd))
            .withColumn("_cross_from", F.lag("_day").over(wdd)))
    spread = spread_to_cutoffs(days, "_day", window_days)
    cross_in = F.when(F.col("_cross_from") > F.col("cutoff_day") - F.lit(window_days),
                      F.col("_cross"))
    agg = (spread.groupBy("server_id", "cutoff_day")
           .agg(F.sum("_n").alias("n_times"), F.min("_first").alias("_first"),
                F.max("_last").alias("_last"),
                F.min(F.least("_min_gap", cross_in)).alias("_min_gap"),
                F.max(F.greatest("_max_gap", cross_in)).alias("_max_gap")))
    sec = float(US_PER_SECOND)
    two = F.col("n_times") >= 2
    out = _in_range(agg, grid).fillna({"n_times": 0})
    cutoff_us = F.col("cutoff_day") * F.lit(US_PER_DAY)
    return out.select(
        *KEY, F.col("n_times").cast("long").alias("n_times"),
        F.when(two, F.col("_min_gap") / sec).alias("min_gap_s"),
        F.when(two, (F.col("_last") - F.col("_first")) / (F.col("n_times") - 1) / sec)
        .alias("mean_gap_s"),
        F.when(two, F.col("_max_gap") / sec).alias("max_gap_s"),
        F.when(F.col("n_times") > 0, (cutoff_us - F.col("_last")) / sec).alias("last_gap_s"))


# Address levels counted over the trailing week: name -> (columns kept,
# whether rows without a column address are left out).
ADDRESS_LEVELS = {
    "n_banks": (["dimm_slot", "rank_id", "bank_id"], False),
    "n_rows": (["dimm_slot", "rank_id", "bank_id", "row_addr"], False),
    "n_cols": (["dimm_slot", "rank_id", "bank_id", "col_addr"], True),
    "n_cells": (["dimm_slot", "rank_id", "bank_id", "row_addr", "col_addr"], True),
}
_ADDRESS_PARTS = ["dimm_slot", "rank_id", "bank_id", "row_addr", "col_addr"]


def dimm_address_features(ce: DataFrame, grid: DataFrame, window_days: int = 7) -> DataFrame:
    """How the trailing week's errors spread over DIMMs, banks, rows, columns, cells."""
    ce_d = ce.withColumn("_day", day_index("collect_time"))
    per_dimm = (spread_to_cutoffs(ce_d.groupBy("server_id", "_day", "dimm_slot")
                                  .agg(F.count(F.lit(1)).alias("_rows")), "_day", window_days,
                                  keys=["server_id"])
                .groupBy("server_id", "cutoff_day", "dimm_slot")
                .agg(F.sum("_rows").alias("_rows")))
    wk = Window.partitionBy(*KEY)
    p = F.col("_rows") / F.sum("_rows").over(wk)
    dimm_stats = (per_dimm.withColumn("_p", p)
                  .groupBy(*KEY)
                  .agg(F.count(F.lit(1)).alias("n_dimms"), F.max("_p").alias("top_dimm_share"),
                       (-F.sum(F.col("_p") * F.log2("_p"))).alias("dimm_entropy")))
    cells = ce_d.select("server_id", "_day", *_ADDRESS_PARTS).distinct()
    items = []
    for level, (cols, needs_col) in ADDRESS_LEVELS.items():
        item = F.struct(*[(F.col(c) if c in cols else F.lit(None).cast("int")).alias(c)
                          for c in _ADDRESS_PARTS])
        keep = F.col("col_addr").isNotNull() if needs_col else F.lit(True)
        items.append(F.when(keep, F.struct(F.lit(level).alias("level"), item.alias("item"))))
    stacked = (cells.select("server_id", "_day", F.explode(F.array(*items)).alias("_x"))
               .filter(F.col("_x").isNotNull())
               .select("server_id", "_day", F.col("_x.level").alias("level"),
                       F.col("_x.item").alias("item")))
    counts = trailing_distinct_counts(stacked, ["server_id"], "level", "item", "_day",
                                      window_days, list(ADDRESS_LEVELS), grid)
    out = _in_range(dimm_stats, grid).join(counts, KEY, "left")
    out = out.fillna(_zero(["n_dimms", *ADDRESS_LEVELS]))
    return out.select(*KEY, *[F.col(c).cast("long").alias(c)
                              for c in ["n_dimms", *ADDRESS_LEVELS]],
                      "top_dimm_share", "dimm_entropy")


def trailing_event_counts(events: DataFrame, time_col: str, grid: DataFrame, name: str,
                          window_days: int = 7) -> DataFrame:
    """Number of event rows in the trailing ``window_days`` of each sample."""
    daily = (events.withColumn("_day", day_index(time_col))
             .groupBy("server_id", "_day").agg(F.count(F.lit(1)).alias("_c")))
    spread = spread_to_cutoffs(daily, "_day", window_days, keys=["server_id"]) \
        .groupBy(*KEY).agg(F.sum("_c").alias(name))
    return _in_range(spread, grid).fillna({name: 0}) \
        .select(*KEY, F.col(name).cast("long").alias(name))


def sensor_window_stats(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """DIMM temperature over the trailing 24 hours of each sample.

    The window is exactly one cutoff day, so a single grouped aggregate per
    (server, day) gives every statistic.
    """
    v = F.col("value")
    daily = (readings.withColumn("cutoff_day", day_index("read_at"))
             .groupBy(*KEY)
             .agg(F.count(F.lit(1)).alias("n_readings"), F.avg(v).alias("mean_temp"),
                  F.max(v).alias("max_temp"), F.min(v).alias("min_temp"),
                  F.stddev_samp(v).alias("std_temp"),
                  F.max_by(v, F.col("read_at")).alias("last_temp")))
    out = _in_range(daily, grid).fillna({"n_readings": 0})
    return out.select(*KEY, F.col("n_readings").cast("long").alias("n_readings"), "mean_temp",
                      "max_temp", "min_temp", "std_temp", "last_temp")


def reporting_grid(data: FleetData, grid: DataFrame) -> DataFrame:
    """Samples of servers that report any BMC telemetry."""
    reporters = data.raw("sensor_readings").select("server_id").distinct()
    return grid.join(reporters, "server_id", "left_semi")


def feature_table(data: FleetData, grid: DataFrame) -> DataFrame:
    """Every feature of every sample in ``grid`` (keyed by server_id, cutoff_day)."""
    ce = data.ce
    trailing = trailing_ce_counts(ce, grid)
    inter = ce_interarrival_features(ce, grid)
    address = dimm_address_features(ce, grid)
    mem_ue = trailing_event_counts(data.memory_ue, "collect_time", grid, "mem_ue_7d")
    kernel_ue = trailing_event_counts(
        data.kernel.filter(F.col("event_class").isin("edac_ue", "mce_panic")), "logged_at",
        grid, "kernel_ue_7d")
    sel_ecc = trailing_event_counts(
        data.sel.filter(F.coalesce(F.col("asserted"), F.lit(True))
                        & (F.col("event") == SEL_ECC_LIMIT)), "event_time", grid,
        "sel_ecc_limit_7d")
    temps = sensor_window_stats(data.valid_readings("dimm_temp"), grid) \
        .select(*KEY, F.col("mean_temp").alias("mean_dimm_temp_24h"))
    attrs = data.servers.select("server_id", "manufacturer", "dimm_vendor", "platform",
                                "dimm_count", "online_at")
    out = (trailing.join(inter, KEY).join(address, KEY).join(mem_ue, KEY)
           .join(kernel_ue, KEY).join(sel_ecc, KEY).join(temps, KEY, "left")
           .join(attrs, "server_id", "left"))
    age = F.floor((F.col("cutoff_day") * F.lit(US_PER_DAY) - micros("online_at"))
                  / F.lit(US_PER_DAY)).cast("int")
    return out.withColumn("age_days", age).select(*KEY, *FEATURE_COLUMNS)


def grid_for(data: FleetData, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    return grid_days(data.servers, start, end)


# Reference SQL (DuckDB) for the sample grid and the trailing-window features.
GRID_SQL = """
grid AS (
  SELECT s.server_id, d.cutoff
  FROM servers s
  JOIN (SELECT unnest(generate_series(TIMESTAMPTZ '2025-01-02 00:00:00+00',
                                      TIMESTAMPTZ '2025-04-01 00:00:00+00',
                                      INTERVAL 1 DAY)) AS cutoff) d
    ON s.online_at <= d.cutoff AND (s.retired_at IS NULL OR s.retired_at > d.cutoff)
)"""

SAMPLE_GRID_SQL = f"""
WITH {GRID_SQL}
SELECT server_id, cutoff, CAST(timezone('UTC', cutoff) AS DATE) AS cutoff_date FROM grid
"""

TRAILING_CE_COUNTS_SQL = f"""
WITH {CLEAN_CE}, {GRID_SQL}
SELECT g.server_id, g.cutoff,
  count(c.collect_time) FILTER (WHERE c.collect_time > g.cutoff - INTERVAL 1 HOUR)::BIGINT AS records_1h,
  coalesce(sum(c.error_count) FILTER (WHERE c.collect_time > g.cutoff - INTERVAL 1 HOUR), 0)::BIGINT AS errors_1h,
  count(c.collect_time) FILTER (WHERE c.collect_time > g.cutoff - INTERVAL 6 HOUR)::BIGINT AS records_6h,
  coalesce(sum(c.error_count) FILTER (WHERE c.collect_time > g.cutoff - INTERVAL 6 HOUR), 0)::BIGINT AS errors_6h,
  count(c.collect_time) FILTER (WHERE c.collect_time > g.cutoff - INTERVAL 24 HOUR)::BIGINT AS records_24h,
  coalesce(sum(c.error_count) FILTER (WHERE c.collect_time > g.cutoff - INTERVAL 24 HOUR), 0)::BIGINT AS errors_24h,
  count(c.collect_time)::BIGINT AS records_7d,
  coalesce(sum(c.error_count), 0)::BIGINT AS errors_7d
FROM grid g
LEFT JOIN ce c ON c.server_id = g.server_id AND c.collect_time > g.cutoff - INTERVAL 7 DAY
              AND c.collect_time <= g.cutoff
GROUP BY g.server_id, g.cutoff
"""

CE_ANOMALY_SCORES_SQL = f"""
WITH {CLEAN_CE}, {GRID_SQL},
x AS (
  SELECT g.server_id, g.cutoff, coalesce(sum(c.error_count), 0)::BIGINT AS errors
  FROM grid g LEFT JOIN ce c ON c.server_id = g.server_id
       AND c.collect_time > g.cutoff - INTERVAL 1 DAY AND c.collect_time <= g.cutoff
  GROUP BY g.server_id, g.cutoff
)
SELECT a.server_id, a.cutoff, a.errors, count(h.errors)::INTEGER AS n_history,
       avg(h.errors) AS mean_14d, stddev_samp(h.errors) AS std_14d,
       CASE WHEN stddev_samp(h.errors) IS NULL OR stddev_samp(h.errors) = 0 THEN NULL
            ELSE (a.errors - avg(h.errors)) / stddev_samp(h.errors) END AS z
FROM x a LEFT JOIN x h ON h.server_id = a.server_id AND h.cutoff < a.cutoff
     AND h.cutoff >= a.cutoff - INTERVAL 14 DAY
GROUP BY a.server_id, a.cutoff, a.errors
"""

CE_INTERARRIVAL_FEATURES_SQL = f"""
WITH {CLEAN_CE}, {GRID_SQL},
t AS (
  SELECT DISTINCT g.server_id, g.cutoff, c.collect_time
  FROM grid g JOIN ce c ON c.server_id = g.server_id
       AND c.collect_time > g.cutoff - INTERVAL 7 DAY AND c.collect_time <= g.cutoff
),
gaps AS (
  SELECT server_id, cutoff, collect_time,
         epoch_us(collect_time) - epoch_us(lag(collect_time) OVER (PARTITION BY server_id, cutoff ORDER BY collect_time)) AS gap
  FROM t
),
agg AS (
  SELECT server_id, cutoff, count(*) AS n, min(gap) AS mn, max(gap) AS mx,
         min(collect_time) AS first_t, max(collect_time) AS last_t
  FROM gaps GROUP BY server_id, cutoff
)
SELECT g.server_id, g.cutoff, coalesce(a.n, 0)::BIGINT AS n_times,
  CASE WHEN a.n >= 2 THEN a.mn / 1e6 END AS min_gap_s,
  CASE WHEN a.n >= 2 THEN (epoch_us(a.last_t) - epoch_us(a.first_t)) / (a.n - 1) / 1e6 END AS mean_gap_s,
  CASE WHEN a.n >= 2 THEN a.mx / 1e6 END AS max_gap_s,
  CASE WHEN a.n >= 1 THEN (epoch_us(g.cutoff) - epoch_us(a.last_t)) / 1e6 END AS last_gap_s
FROM grid g LEFT JOIN agg a ON a.server_id = g.server_id AND a.cutoff = g.cutoff
"""

DIMM_ADDRESS_FEATURES_SQL = f"""
WITH {CLEAN_CE}, {GRID_SQL},
w AS (
  SELECT g.server_id, g.cutoff, c.*
  FROM grid g JOIN ce c ON c.server_id = g.server_id
       AND c.collect_time > g.cutoff - INTERVAL 7 DAY AND c.collect_time <= g.cutoff
),
d AS (
  SELECT server_id, cutoff, dimm_slot, count(*) AS r FROM w GROUP BY ALL
),
e AS (
  SELECT server_id, cutoff, max(r / t) AS top_dimm_share, -sum((r / t) * log2(r / t)) AS dimm_entropy
  FROM (SELECT *, sum(r) OVER (PARTITION BY server_id, cutoff) AS t FROM d) GROUP BY ALL
),
n AS (
  SELECT server_id, cutoff,
    count(DISTINCT dimm_slot) AS n_dimms,
    count(DISTINCT (dimm_slot, rank_id, bank_id)) AS n_banks,
    count(DISTINCT (dimm_slot, rank_id, bank_id, row_addr)) AS n_rows,
    count(DISTINCT (dimm_slot, rank_id, bank_id, col_addr)) FILTER (WHERE col_addr IS NOT NULL) AS n_cols,
    count(DISTINCT (dimm_slot, rank_id, bank_id, row_addr, col_addr)) FILTER (WHERE col_addr IS NOT NULL) AS n_cells
  FROM w GROUP BY ALL
)
SELECT g.server_id, g.cutoff, coalesce(n.n_dimms, 0)::BIGINT AS n_dimms,
  coalesce(n.n_banks, 0)::BIGINT AS n_banks, coalesce(n.n_rows, 0)::BIGINT AS n_rows,
  coalesce(n.n_cols, 0)::BIGINT AS n_cols, coalesce(n.n_cells, 0)::BIGINT AS n_cells,
  e.top_dimm_share, e.dimm_entropy
FROM grid g LEFT JOIN n ON n.server_id = g.server_id AND n.cutoff = g.cutoff
LEFT JOIN e ON e.server_id = g.server_id AND e.cutoff = g.cutoff
"""
