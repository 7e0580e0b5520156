"""Per-server daily activity counts from each log source.

All counts are plain grouped aggregations: Spark combines them map-side, so
a server that logs a third of all rows sends one partial row per task to the
shuffle instead of its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dramwatch.oracle_sql import CLEAN_CE as _CLEAN_CE
from dramwatch.oracle_sql import CLEAN_MCE, KERNEL_EVENTS, SEL_EVENTS
from dramwatch.plans.fleet import FleetData


def ce_daily_counts(ce: DataFrame) -> DataFrame:
    """Corrected-error records, errors and distinct DIMMs per server and UTC day."""
    return (ce.groupBy("server_id", "event_date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("error_count").cast("long").alias("errors"),
                 F.countDistinct("dimm_slot").alias("dimms"),
                 F.min("collect_time").alias("first_time"),
                 F.max("collect_time").alias("last_time")))


def mce_daily_counts(mce: DataFrame) -> DataFrame:
    """Machine-check records per server and day by severity, unit and status bit."""
    sev, unit = F.col("severity"), F.col("unit")
    return (mce.groupBy("server_id", "event_date")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(sev == "corrected").alias("n_corrected"),
                 F.count_if(sev == "uncorrected").alias("n_uncorrected"),
                 F.count_if(sev == "deferred").alias("n_deferred"),
                 F.count_if(sev == "fatal").alias("n_fatal"),
                 F.count_if(sev.isNull()).alias("n_unknown"),
                 F.count_if(unit == "memory").alias("n_memory"),
                 F.count_if((unit == "memory") & (sev != "corrected")).alias("n_memory_ue"),
                 F.count_if(F.col("uncorrected")).alias("n_status_uc")))


def kernel_daily_counts(kernel: DataFrame) -> DataFrame:
    """Memory-related kernel events per server and UTC day of logged_at."""
    cls = F.col("event_class")
    return (kernel.withColumn("log_date", F.to_date("logged_at"))
            .groupBy("server_id", "log_date")
            .agg(F.sum(F.when(cls == "edac_ce", F.coalesce(F.col("error_count"), F.lit(1)))
                       .otherwise(0)).cast("long").alias("ce_errors"),
                 F.count_if(cls == "edac_ue").alias("ue_lines"),
                 F.count_if(cls == "memory_failure").alias("memory_failures"),
                 F.count_if((cls == "memory_failure") & (F.col("recovery") == "Failed"))
                 .alias("recovery_failed"),
                 F.count_if(cls == "mce_logged").alias("mce_logged"),
                 F.count_if(cls == "mce_panic").alias("panics")))


# BMC memory events counted by the daily SEL job (exact text).
SEL_ECC_LIMIT = "Correctable ECC logging limit reached"
SEL_UNCORRECTABLE = "Uncorrectable ECC"
SEL_SCRUB_FAILED = "Memory scrub failed"


def sel_daily_counts(sel: DataFrame) -> DataFrame:
    """Asserted (or unflagged) BMC memory events per server and day."""
    ev = F.col("event")
    memory = sel.filter(F.coalesce(F.col("asserted"), F.lit(True))
                        & (F.col("sel_type") == "Memory"))
    return (memory.groupBy("server_id", "event_date")
            .agg(F.count(F.lit(1)).alias("n_memory"),
                 F.count_if(ev == SEL_ECC_LIMIT).alias("n_ecc_limit"),
                 F.count_if(ev == SEL_UNCORRECTABLE).alias("n_uncorrectable"),
                 F.count_if(ev == SEL_SCRUB_FAILED).alias("n_scrub_failed"),
                 F.count_if(F.col("severity") == "critical").alias("n_critical")))


def run_ce_daily_counts(data: FleetData) -> DataFrame:
    return ce_daily_counts(data.ce)


def run_mce_daily_counts(data: FleetData) -> DataFrame:
    return mce_daily_counts(data.mce)


def run_kernel_daily_counts(data: FleetData) -> DataFrame:
    return kernel_daily_counts(data.kernel)


def run_sel_daily_counts(data: FleetData) -> DataFrame:
    return sel_daily_counts(data.sel)


# Reference SQL (DuckDB) for the CE daily counts.

CE_DAILY_COUNTS_SQL = f"""
WITH {_CLEAN_CE}
SELECT server_id, event_date, count(*)::BIGINT AS records, sum(error_count)::BIGINT AS errors,
       count(DISTINCT dimm_slot)::BIGINT AS dimms, min(collect_time) AS first_time,
       max(collect_time) AS last_time
FROM ce GROUP BY server_id, event_date
"""

MCE_DAILY_COUNTS_SQL = f"""
WITH {CLEAN_MCE}
SELECT server_id, event_date, count(*)::BIGINT AS n_records,
  count(*) FILTER (WHERE severity = 'corrected')::BIGINT AS n_corrected,
  count(*) FILTER (WHERE severity = 'uncorrected')::BIGINT AS n_uncorrected,
  count(*) FILTER (WHERE severity = 'deferred')::BIGINT AS n_deferred,
  count(*) FILTER (WHERE severity = 'fatal')::BIGINT AS n_fatal,
  count(*) FILTER (WHERE severity IS NULL)::BIGINT AS n_unknown,
  count(*) FILTER (WHERE unit = 'memory')::BIGINT AS n_memory,
  count(*) FILTER (WHERE unit = 'memory' AND severity <> 'corrected')::BIGINT AS n_memory_ue,
  count(*) FILTER (WHERE uncorrected)::BIGINT AS n_status_uc
FROM mce GROUP BY server_id, event_date
"""

KERNEL_DAILY_COUNTS_SQL = f"""
WITH {KERNEL_EVENTS}
SELECT server_id, CAST(timezone('UTC', logged_at) AS DATE) AS log_date,
  coalesce(sum(coalesce(error_count, 1)) FILTER (WHERE event_class = 'edac_ce'), 0)::BIGINT AS ce_errors,
  count(*) FILTER (WHERE event_class = 'edac_ue')::BIGINT AS ue_lines,
  count(*) FILTER (WHERE event_class = 'memory_failure')::BIGINT AS memory_failures,
  count(*) FILTER (WHERE event_class = 'memory_failure' AND recovery = 'Failed')::BIGINT AS recovery_failed,
  count(*) FILTER (WHERE event_class = 'mce_logged')::BIGINT AS mce_logged,
  count(*) FILTER (WHERE event_class = 'mce_panic')::BIGINT AS panics
FROM kernel GROUP BY ALL
"""

SEL_DAILY_COUNTS_SQL = f"""
WITH {SEL_EVENTS}
SELECT server_id, event_date, count(*)::BIGINT AS n_memory,
  count(*) FILTER (WHERE event = 'Correctable ECC logging limit reached')::BIGINT AS n_ecc_limit,
  count(*) FILTER (WHERE event = 'Uncorrectable ECC')::BIGINT AS n_uncorrectable,
  count(*) FILTER (WHERE event = 'Memory scrub failed')::BIGINT AS n_scrub_failed,
  count(*) FILTER (WHERE severity = 'critical')::BIGINT AS n_critical
FROM sel WHERE coalesce(asserted, true) AND sel_type = 'Memory'
GROUP BY server_id, event_date
"""
