"""Which servers are behind a surge of corrected errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramwatch.oracle_sql import CLEAN_CE
from dramwatch.plans.fleet import FleetData

ATTRIBUTES = ["site", "rack", "manufacturer", "platform", "dimm_vendor"]
SURGE_START, SURGE_END = "2025-01-08", "2025-03-31"
BEFORE = 7           # days that tell the usual errors
_MASKS = 1 << len(ATTRIBUTES)


def _with_days_before(daily: DataFrame, *keys: str) -> DataFrame:
    """Errors of each day and of the days before it, by ``keys`` and day.

    ``excess`` is ``BEFORE`` times what a day has above the usual: a whole number.
    """
    offset = F.explode(F.sequence(F.lit(0), F.lit(BEFORE))).alias("_offset")
    today = F.col("_offset") == 0
    return (daily.select(*keys, "event_date", "errors", offset)
            .groupBy(*keys, F.date_add("event_date", F.col("_offset")).alias("day"))
            .agg(F.sum(F.when(today, F.col("errors")).otherwise(0)).alias("errors"),
                 F.sum(F.when(today, 0).otherwise(F.col("errors"))).alias("before"))
            .withColumn("excess", BEFORE * F.col("errors") - F.col("before")))


def _groups(cells: DataFrame, masks) -> DataFrame:
    """Each row once for every set of attributes in ``masks``; the other attributes become null."""
    spread = cells.withColumn("_mask", F.explode(masks))
    return spread.withColumns({a: F.when(F.getbit("_mask", F.lit(i)) == 1, F.col(a))
                               for i, a in enumerate(ATTRIBUTES)})


def explain_error_surge(data: FleetData, start: str = SURGE_START, end: str = SURGE_END,
                        factor: float = 1.5, share: float = 0.5) -> DataFrame:
    """Days on which the fleet's errors surged, with the smallest group of servers behind each.

    A group holds all servers with given values of some attributes.  It explains a
    surge if its excess over the week before is at least ``share`` of the fleet's.
    Groups are built from the surge days' excess by attribute values.  A group's excess is at
    most the sum of its positive parts, so a value without enough of them can't be
    part of an answer and is never combined with others.
    """
    daily = data.ce.groupBy("server_id", "event_date").agg(F.sum("error_count").alias("errors"))
    fleet = _with_days_before(daily.groupBy("event_date").agg(F.sum("errors").alias("errors")))
    surges = fleet.filter(F.col("day").between(start, end) & (F.col("errors") > 0)
                          & (F.col("errors") >= factor * F.col("before") / BEFORE)).select(
        "day", F.col("errors").alias("_errors"), F.col("before").alias("_before"),
        F.col("excess").alias("_fleet"))

    servers = data.servers.select("server_id", *ATTRIBUTES)
    by_values = daily.join(servers, "server_id").groupBy(*ATTRIBUTES, "event_date").agg(
        F.sum("errors").alias("errors"))
    cells = _with_days_before(by_values, *ATTRIBUTES).join(surges, "day")
    enough = F.col("excess") >= share * F.col("_fleet")

    values = F.array(*[F.struct(F.lit(i).alias("attribute"), F.col(a).alias("value"))
                       for i, a in enumerate(ATTRIBUTES)])
    strong = (cells.filter("excess > 0").select("day", "_fleet", "excess", F.explode(values).alias("_v"))
              .groupBy("day", "_fleet", "_v").agg(F.sum("excess").alias("excess")).filter(enough)
              .groupBy("day").agg(F.collect_list("_v").alias("_strong")))
    usable = F.aggregate(values, F.lit(0), lambda mask, v: mask + F.when(
        F.array_contains("_strong", v), F.call_function("shiftleft", F.lit(1), v["attribute"])).otherwise(0))
    # Put into an array of one, so that it isn't worked out again for every mask.
    masks = F.transform(F.array(usable), lambda own: F.filter(
        F.sequence(F.lit(0), F.lit(_MASKS - 1)), lambda m: m.bitwiseAND(own) == m))[0]
    # Without a strong value only the whole fleet is left.
    rows = cells.join(strong, "day", "left")
    found = (_groups(rows, masks).groupBy("day", "_errors", "_before", "_fleet", "_mask", *ATTRIBUTES)
             .agg(F.sum("excess").alias("excess")).filter(enough))

    sizes = (_groups(servers.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("n")),
                     F.sequence(F.lit(0), F.lit(_MASKS - 1)))
             .groupBy("_mask", *ATTRIBUTES).agg(F.sum("n").alias("n_servers")))
    f, s = found.alias("f"), sizes.alias("s")
    same = F.col("f._mask") == F.col("s._mask")
    for a in ATTRIBUTES:
        same = same & F.col(f"f.{a}").eqNullSafe(F.col(f"s.{a}"))
    chosen = F.filter(F.array(*[F.struct(F.lit(i).alias("at"), F.lit(a).alias("name"),
                                         F.col(f"f.{a}").alias("value"))
                                for i, a in enumerate(ATTRIBUTES)]),
                      lambda x: F.getbit("f._mask", x["at"]) == 1)
    best = (f.join(s, same).withColumn("_chosen", chosen).groupBy("day", "_errors", "_before", "_fleet")
            .agg(F.min(F.struct("n_servers", F.size("_chosen").alias("_k"), (-F.col("excess")).alias("_less"),
                                F.col("_chosen.at").alias("_at"), F.col("_chosen.value").alias("values"),
                                F.col("_chosen.name").alias("attributes"))).alias("_b")))
    return best.select("day", F.col("_errors").alias("errors"), (F.col("_before") / BEFORE).alias("usual_errors"),
                       "_b.attributes", "_b.values", "_b.n_servers",
                       (-F.col("_b._less") / F.col("_fleet")).alias("explained_share"))


# Reference SQL (DuckDB): every group of every combination of attributes.
EXPLAIN_ERROR_SURGE_SQL = f"""
WITH {CLEAN_CE},
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '{SURGE_START}', DATE '{SURGE_END}', INTERVAL 1 DAY) t(d)),
per_server AS (
  SELECT day, server_id, coalesce(sum(error_count) FILTER (WHERE event_date = day), 0)::BIGINT AS errors,
    coalesce(sum(error_count) FILTER (WHERE event_date < day), 0)::BIGINT AS before
  FROM days JOIN ce ON event_date BETWEEN day - 7 AND day GROUP BY ALL
),
fleet AS (
  SELECT day, sum(errors)::BIGINT AS errors, sum(before)::BIGINT AS before FROM per_server GROUP BY day
  HAVING sum(errors) > 0 AND sum(errors) >= 1.5 * sum(before) / 7
),
grouped AS (
  SELECT f.day, f.errors, f.before, GROUPING(site, rack, manufacturer, platform, dimm_vendor) AS missing,
    site, rack, manufacturer, platform, dimm_vendor, count(*) AS n_servers,
    coalesce(sum(7 * p.errors - p.before), 0)::BIGINT AS excess
  FROM fleet f CROSS JOIN servers s LEFT JOIN per_server p ON p.day = f.day AND p.server_id = s.server_id
  GROUP BY f.day, f.errors, f.before, CUBE (site, rack, manufacturer, platform, dimm_vendor)
),
named AS (
  SELECT *, list_filter([{", ".join(f"CASE WHEN missing & {1 << (4 - i)} = 0 THEN {i + 1} END" for i in range(5))}],
                        lambda x: x IS NOT NULL) AS which
  FROM grouped WHERE excess >= 0.5 * (7 * errors - before)
)
SELECT day, errors, before / 7 AS usual_errors,
  list_transform(which, lambda i: ['site', 'rack', 'manufacturer', 'platform', 'dimm_vendor'][i]) AS attributes,
  list_transform(which, lambda i: [site, rack, manufacturer, platform, dimm_vendor][i]) AS values, n_servers,
  excess / (7 * errors - before) AS explained_share
FROM named
QUALIFY row_number() OVER (PARTITION BY day ORDER BY n_servers, len(which), excess DESC, which,
  {", ".join(f"{a} NULLS FIRST" for a in ATTRIBUTES)}) = 1
"""
