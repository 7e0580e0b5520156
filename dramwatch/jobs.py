"""Job entry points: one function per job, taking (spark, data folder).

Each function reads the raw tables under ``root`` (``<root>/<table>.parquet``)
and returns the job's result as a DataFrame.  Jobs whose output is a stored
table write it under a fresh folder in the session's shared work folder
(``spark.checkpoint.dir``) and return the table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dramwatch.plans import (
    alerts, cell_regions, cell_sketches, daily_counts, episodes, feature_quality, features, hazard,
    incremental, ingest_jobs, itemsets, labels, maintenance, models, reliability, reports, seasonal,
    sensors, sequences, similar_failures, spares, surges, triggers)
from dramwatch.plans.fleet import GRID_END, GRID_START, FleetData, StoredFleetData
from dramwatch.sources.sinks import read_written, write_table
from dramwatch.session import run_dir


def ce_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Corrected-error records, errors and DIMMs per server and UTC day."""
    return daily_counts.run_ce_daily_counts(FleetData(spark, root))


def mce_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Machine-check records per server and day by severity, unit and status bit."""
    return daily_counts.run_mce_daily_counts(FleetData(spark, root))


def kernel_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Memory-related kernel events per server and day."""
    return daily_counts.run_kernel_daily_counts(FleetData(spark, root))


def sel_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Memory-related BMC events per server and day."""
    return daily_counts.run_sel_daily_counts(FleetData(spark, root))


def sample_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every in-service server at every daily cutoff."""
    data = FleetData(spark, root)
    return features.sample_grid(data.servers)


def trailing_ce_counts(spark: SparkSession, root: str) -> DataFrame:
    """Corrected-error records and errors over trailing windows at each cutoff."""
    data = FleetData(spark, root)
    return features.with_cutoff(features.trailing_ce_counts(data.ce, features.grid_for(data)))


def ce_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each server-day's errors scored against the server's previous two weeks."""
    data = FleetData(spark, root)
    return features.with_cutoff(features.ce_anomaly_scores(data.ce, features.grid_for(data)))


def ce_interarrival_features(spark: SparkSession, root: str) -> DataFrame:
    """How closely corrected errors follow each other in the week before each cutoff."""
    data = FleetData(spark, root)
    return features.with_cutoff(
        features.ce_interarrival_features(data.ce, features.grid_for(data)))


def dimm_address_features(spark: SparkSession, root: str) -> DataFrame:
    """Spread of the week's corrected errors over DIMMs, banks, rows, columns, cells."""
    data = FleetData(spark, root)
    return features.with_cutoff(features.dimm_address_features(data.ce, features.grid_for(data)))


def sensor_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """DIMM temperature over the day before each cutoff, for reporting servers."""
    data = FleetData(spark, root)
    grid = features.reporting_grid(data, features.grid_for(data))
    return features.with_cutoff(
        features.sensor_window_stats(data.valid_readings("dimm_temp"), grid))


def daily_feature_table(spark: SparkSession, root: str, start: str = GRID_START,
                        end: str = GRID_END, out: str | None = None) -> DataFrame:
    """The point-in-time feature table, written partitioned by cutoff date.

    With ``out``, the cutoffs from ``start`` to ``end`` (UTC midnights) replace
    those dates in an existing table; its other dates stay.  Only the logs that
    these cutoffs look back on are read.
    """
    since = dt.datetime.fromisoformat(start) - dt.timedelta(days=7)
    data = StoredFleetData.store(FleetData(spark, root, since.isoformat(sep=" "), end),
                                 run_dir(spark, "clean_sources"))
    table = features.with_cutoff(features.feature_table(data, features.grid_for(data, start, end)))
    path = out or run_dir(spark, "daily_feature_table")
    write_table(table.withColumn("cutoff_date", F.to_date("cutoff")), path, "cutoff_date",
                gather=True)
    return read_written(table, path)


def _data(spark: SparkSession, root: str) -> FleetData:
    return FleetData(spark, root)


def _stored(spark: SparkSession, root: str) -> StoredFleetData:
    """Clean every source once into the work folder for jobs that reuse them."""
    return StoredFleetData.store(FleetData(spark, root), run_dir(spark, "clean_sources"))


# -- ingest jobs -------------------------------------------------------------

def ingest_ce_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Clean corrected-error table (by event_date) plus a quarantine of bad rows."""
    return ingest_jobs.ingest_ce_addresses(_data(spark, root), run_dir(spark, "ingest_ce"))


def ingest_mce_records(spark: SparkSession, root: str) -> DataFrame:
    """Machine-check table, one row per record id, decoded and catalogued."""
    return ingest_jobs.ingest_mce_records(_data(spark, root), run_dir(spark, "ingest_mce"))


def parse_kernel_lines(spark: SparkSession, root: str) -> DataFrame:
    """Memory events parsed from kernel lines, stored by UTC date of logged_at."""
    return ingest_jobs.parse_kernel_lines(_data(spark, root), run_dir(spark, "parse_kernel"))


def ingest_sel_records(spark: SparkSession, root: str) -> DataFrame:
    """BMC event-log JSON parsed into typed rows; unreadable bodies quarantined."""
    return ingest_jobs.ingest_sel_records(_data(spark, root), run_dir(spark, "ingest_sel"))


def ingest_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """BMC telemetry without copies, failed reads voided, stored by read date."""
    return ingest_jobs.ingest_sensor_readings(_data(spark, root), run_dir(spark, "ingest_sensor"))


def build_failure_events(spark: SparkSession, root: str) -> DataFrame:
    """One failure event per memory failure, from the repair tickets."""
    return ingest_jobs.build_failure_events(_data(spark, root), run_dir(spark, "failures"))


# -- reports -----------------------------------------------------------------

def fleet_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Shares of servers with CE, UE and failures by site, manufacturer, vendor."""
    return reports.fleet_error_rates(_data(spark, root))


def error_cube_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Errors and failures per hundred servers over platform/vendor/size subsets."""
    return reports.error_cube_by_cohort(_data(spark, root))


def failure_rate_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Memory failures per thousand server-months by vendor and manufacturer."""
    return reports.failure_rate_by_cohort(_data(spark, root))


def hourly_error_profile(spark: SparkSession, root: str) -> DataFrame:
    """Machine-check records by hour of day and hardware unit."""
    return reports.hourly_error_profile(_data(spark, root))


def daily_fleet_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per cutoff for the fleet report."""
    data = _data(spark, root)
    return reports.daily_fleet_summary(data, features.grid_for(data))


def top_noisy_servers(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the ten servers logging the most corrected errors."""
    return reports.top_noisy_servers(_data(spark, root))


def unknown_error_codes(spark: SparkSession, root: str) -> DataFrame:
    """Machine-check codes missing from the catalog."""
    return reports.unknown_error_codes(_data(spark, root))


def decode_mce_status(spark: SparkSession, root: str) -> DataFrame:
    """Status register of every record decoded into flag bits and code fields."""
    return reports.decode_mce_status(_data(spark, root))


def kernel_message_templates(spark: SparkSession, root: str) -> DataFrame:
    """Kernel message templates and their frequencies."""
    return reports.kernel_message_templates(_data(spark, root))


def duplicate_ticket_groups(spark: SparkSession, root: str) -> DataFrame:
    """Failures reported by more than one ticket."""
    return reports.duplicate_ticket_groups(_data(spark, root))


def retired_server_activity(spark: SparkSession, root: str) -> DataFrame:
    """Retired servers that keep sending logs."""
    return reports.retired_server_activity(_data(spark, root))


def resolve_server_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw server identifiers of every source mapped to inventory."""
    return reports.resolve_server_keys(_data(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-source collector health counts."""
    return reports.data_quality_report(_data(spark, root))


def ingestion_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact collector-lag percentiles per source and arrival day."""
    return reports.ingestion_lag_percentiles(_data(spark, root))


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate collector-lag quantiles per source and arrival day."""
    return reports.approx_lag_quantiles(_data(spark, root))


def approx_distinct_cells(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct faulty memory cells per server."""
    return reports.approx_distinct_cells(_data(spark, root))


def dimm_fault_modes(spark: SparkSession, root: str) -> DataFrame:
    """Fault shape of each erroring DIMM."""
    return reports.dimm_fault_modes(_data(spark, root))


def unified_error_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Corrected errors and machine checks as one numbered per-server timeline."""
    return reports.unified_error_timeline(_data(spark, root))


# -- episodes and telemetry --------------------------------------------------

def ce_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Corrected errors grouped into bursts separated by quiet gaps over six hours."""
    return episodes.run_ce_bursts(_data(spark, root))


def ce_storm_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive hours with at least a hundred corrected errors per hour."""
    return episodes.ce_storm_episodes(_data(spark, root).ce)


def sensor_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches longer than twelve hours without a reading from a sensor."""
    return episodes.run_sensor_gaps(_data(spark, root))


def rack_failure_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Racks where several servers failed close together in time."""
    data = _data(spark, root)
    return episodes.rack_failure_clusters(data.failures, data.servers)


def sensor_hourly_resample(spark: SparkSession, root: str) -> DataFrame:
    """Hourly telemetry series per server and sensor with short gaps filled."""
    return sensors.sensor_hourly_resample(_data(spark, root).valid_readings())


def ce_with_latest_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Each corrected error with its server's latest fresh DIMM temperature."""
    return sensors.ce_with_latest_temperature(_data(spark, root))


def temperature_error_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of hourly DIMM temperature with hourly corrected errors."""
    return sensors.temperature_error_correlation(_data(spark, root))


# -- reliability -------------------------------------------------------------

def time_to_first_error(spark: SparkSession, root: str) -> DataFrame:
    """Hours from going into service to the first CE, UE and failure of each server."""
    return reliability.time_to_first_error(_data(spark, root))


def survival_after_first_ue(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier curve from the first uncorrected memory error to failure."""
    return reliability.survival_after_first_ue(_data(spark, root))


def failing_dimm_localization(spark: SparkSession, root: str) -> DataFrame:
    """Most likely faulty DIMM of each failure, checked against the ticket's slot."""
    return reliability.failing_dimm_localization(_data(spark, root))


def repair_effect(spark: SparkSession, root: str) -> DataFrame:
    """Corrected errors in the week before and after each failure."""
    return reliability.repair_effect(_data(spark, root))


def ue_precursor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Corrected errors preceding each uncorrected memory machine check."""
    return reliability.ue_precursor_counts(_data(spark, root))


def server_health_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time health summary of every server."""
    return reliability.server_health_snapshot(_data(spark, root))


def correlate_ue_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Uncorrected memory errors of all logs as incidents, with the failure each led to."""
    return maintenance.correlate_ue_incidents(_data(spark, root))


def plan_memory_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Memory rows to map out and DIMMs to replace in the next maintenance round."""
    return maintenance.plan_memory_repairs(_data(spark, root))


def cohort_rate_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The day on which each cohort's share of erring servers shifted most."""
    return maintenance.cohort_rate_shifts(_data(spark, root))


# -- labels and alerting -----------------------------------------------------

def explain_error_surge(spark: SparkSession, root: str) -> DataFrame:
    """Days with a surge of corrected errors, and the smallest group of servers behind each."""
    return surges.explain_error_surge(FleetData(spark, root))


def failure_hazard_factors(spark: SparkSession, root: str) -> DataFrame:
    """How much each server trait raises the risk of memory failure, all others being equal."""
    return hazard.failure_hazard_factors(FleetData(spark, root))


def event_kind_triggers(spark: SparkSession, root: str) -> DataFrame:
    """How many events of each kind a memory event triggers on its server, and how soon."""
    data = FleetData(spark, root)
    return triggers.event_kind_triggers(triggers.memory_events(data), data.servers)


def plan_spare_stock(spark: SparkSession, root: str) -> DataFrame:
    """Spare DIMMs that each site needs to last until the next delivery."""
    return spares.plan_spare_stock(FleetData(spark, root))


def sensor_seasonal_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry readings against what their daily and weekly cycles predict."""
    return seasonal.sensor_seasonal_residuals(seasonal.stored_readings(FleetData(spark, root)))


def any_period_distinct_cells(spark: SparkSession, root: str) -> DataFrame:
    """Distinct faulty cells per server in each month and all three, from stored daily summaries."""
    path = run_dir(spark, "daily_cells")
    cell_sketches.store_daily_cells(FleetData(spark, root), path)
    return cell_sketches.distinct_cells(spark, path)


def faulty_cell_regions(spark: SparkSession, root: str) -> DataFrame:
    """Connected damaged regions within memory banks."""
    return cell_regions.faulty_cell_regions(FleetData(spark, root).ce)


def _labels(data: FleetData) -> DataFrame:
    return labels.failure_labels(features.grid_for(data), data.failures)


def failure_labels(spark: SparkSession, root: str) -> DataFrame:
    """Time to the next memory failure and the within-horizon label of each sample."""
    return features.with_cutoff(_labels(_data(spark, root)))


def _training_set(data: FleetData) -> DataFrame:
    grid = features.grid_for(data)
    return labels.training_set(features.feature_table(data, grid), _labels(data))


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Features joined with labels, split by time; stored partitioned by split."""
    table = features.with_cutoff(_training_set(_stored(spark, root)))
    path = run_dir(spark, "training_set")
    write_table(table, path, "split")
    return read_written(table, path)


def downsample_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with every positive and a repeatable tenth of the negatives."""
    data = _data(spark, root)
    # Every sample has a feature row, so the training rows are the labelled
    # samples on the train side of the split.
    train = labels.training_set(features.grid_for(data).select(
        *features.KEY, *[F.lit(None).alias(c) for c in features.FEATURE_COLUMNS]),
        _labels(data)).filter(F.col("split") == "train")
    return features.with_cutoff(labels.downsample_negatives(train))


def feature_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How well each model feature alone separates failing samples, and how far it drifts."""
    return feature_quality.feature_quality(training_set(spark, root))


def _scores(data: FleetData) -> DataFrame:
    counts = features.trailing_ce_counts(data.ce, features.grid_for(data))
    return counts.select(*features.KEY, F.col("errors_24h").alias("score"))


def select_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Per cutoff, the highest-risk servers at or above the threshold, at most k."""
    return features.with_cutoff(alerts.select_alerts(_scores(_data(spark, root))))


def evaluate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 of the selected alerts against real failures."""
    data = _data(spark, root)
    return alerts.evaluate_alerts(alerts.select_alerts(_scores(data)), data.failures)


def alert_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """How long before each failure the first alert came."""
    data = _data(spark, root)
    return alerts.alert_lead_times(alerts.select_alerts(_scores(data)), data.failures)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 of a threshold rule across a list of thresholds."""
    data = _data(spark, root)
    return alerts.threshold_sweep(_scores(data), data.failures)


def rule_based_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Baseline threshold alerts with per-server suppression; stored as a table."""
    data = _stored(spark, root)
    table = features.with_cutoff(alerts.rule_based_alerts(
        features.feature_table(data, features.grid_for(data))))
    path = run_dir(spark, "rule_based_alerts")
    write_table(table, path)
    return read_written(table, path)


def similar_past_failures(spark: SparkSession, root: str) -> DataFrame:
    """For each alert of the last week, the past failures that looked most alike beforehand."""
    data = _stored(spark, root)
    raised = alerts.rule_based_alerts(features.feature_table(data, features.grid_for(data)))
    return features.with_cutoff(similar_failures.similar_past_failures(
        raised, data.failures, itemsets.event_kinds(data)))


# -- models ------------------------------------------------------------------

def _materialized_training_set(spark: SparkSession, data: FleetData) -> DataFrame:
    """The training set written once to the work folder, cutting the lineage
    before several fits and scorings read it."""
    table = _training_set(data)
    path = run_dir(spark, "training_set")
    write_table(table, path, "split")
    return read_written(table, path)


def fit_and_save_failure_model(spark: SparkSession, data: FleetData, rate: float = 0.1):
    """Fit on the downsampled train split, score the test split, save the model.

    Returns (model path, scored test rows, test AUC).
    """
    ts = _materialized_training_set(spark, data)
    train = labels.weighted_sample(ts.filter(F.col("split") == "train"), rate)
    model = models.fit_failure_model(train, weighted=True)
    scored = models.score(model, ts.filter(F.col("split") == "test"))
    auc = models.area_under_roc(scored)
    path = run_dir(spark, "failure_model")
    models.save_model(model, path, {"test_auc": auc, "downsample_rate": rate})
    return path, scored, auc


def train_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the failure classifier, save it with its features, score the test split."""
    _, scored, _ = fit_and_save_failure_model(spark, _stored(spark, root))
    return features.with_cutoff(scored.select(*features.KEY, "score", "label"))


def score_cutoff(spark: SparkSession, root: str, model_path: str, cutoff: str,
                 threshold: float = 0.5, out: str | None = None) -> DataFrame:
    """Score every in-service server at one cutoff with a saved model.

    Only the week of logs before the cutoff is read.  The day's risk table is
    written partitioned by cutoff date; a rerun replaces that partition.
    """
    c = dt.datetime.fromisoformat(cutoff)
    since = (c - dt.timedelta(days=7)).isoformat(sep=" ")
    data = FleetData(spark, root, since=since, until=c.isoformat(sep=" "))
    grid = features.grid_days(data.servers, cutoff, cutoff)
    model = models.load_model(model_path)
    scored = models.score(model, features.feature_table(data, grid))
    table = features.with_cutoff(scored.select(
        *features.KEY, "score", (F.col("score") >= F.lit(threshold)).alias("alert")))
    path = out or run_dir(spark, "risk_scores")
    write_table(table.withColumn("cutoff_date", F.to_date("cutoff")), path, "cutoff_date")
    return read_written(table, path).filter(F.col("cutoff") == F.lit(cutoff).cast("timestamp"))


SCORING_CUTOFF = "2025-04-01 00:00:00"


def score_failures(spark: SparkSession, root: str) -> DataFrame:
    """Daily risk table at one cutoff, from a freshly trained and saved model."""
    path, _, _ = fit_and_save_failure_model(spark, _stored(spark, root))
    return score_cutoff(spark, root, path, SCORING_CUTOFF)


def time_to_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Hours left until failure, predicted for recent samples expected to fail.

    Samples whose outcome is not known yet are predicted too; their
    ``hours_to_failure`` and error are null.
    """
    data = _stored(spark, root)
    samples = (features.feature_table(data, features.grid_for(data))
               .join(_labels(data).select(*features.KEY, "label", "hours_to_failure"),
                     features.KEY, "left")
               .withColumn("split", labels.time_split()).filter(F.col("split").isNotNull()))
    path = run_dir(spark, "time_to_failure_samples")
    write_table(samples, path)
    found = models.predict_hours_left(read_written(samples, path))
    return features.with_cutoff(found.select(
        *features.KEY, "score", "hours_to_failure", F.col("prediction").alias("predicted_hours"),
        F.abs(F.col("prediction") - F.col("hours_to_failure")).alias("abs_error_hours")))


# Split dates of the rolling backtest (UTC) and the length of each test period.
BACKTEST_SPLITS = ["2025-02-01 00:00:00", "2025-02-15 00:00:00", "2025-03-01 00:00:00",
                   "2025-03-15 00:00:00"]
BACKTEST_TEST_DAYS = 14


def rolling_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Retrain and evaluate the failure model at several successive split dates."""
    data = _stored(spark, root)
    grid = features.grid_for(data)
    table = features.feature_table(data, grid).join(
        _labels(data).select(*features.KEY, "label", "hours_to_failure"), features.KEY)
    path = run_dir(spark, "backtest_samples")
    write_table(table, path)
    samples = read_written(table, path)
    horizon_days = 7
    rows = []
    for split in BACKTEST_SPLITS:
        split_day = int(dt.datetime.fromisoformat(split).replace(
            tzinfo=dt.timezone.utc).timestamp()) // 86400
        train = samples.filter(F.col("cutoff_day") + horizon_days <= split_day)
        test = samples.filter((F.col("cutoff_day") >= split_day)
                              & (F.col("cutoff_day") < split_day + BACKTEST_TEST_DAYS))
        counts = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
        if not counts["p"]:
            rows.append((split, counts["n"], 0, test.count(), None, None))
            continue
        model = models.fit_failure_model(labels.weighted_sample(train), weighted=True)
        scored = models.score(model, test)
        tc = scored.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
        rows.append((split, counts["n"], counts["p"], tc["n"], tc["p"],
                     models.area_under_roc(scored)))
    return spark.createDataFrame(rows, "split_at string, n_train long, train_positives long, "
                                       "n_test long, test_positives long, test_auc double") \
        .withColumn("split_at", F.col("split_at").cast("timestamp"))


def server_profiles(data: FleetData) -> DataFrame:
    """Per-server error profile over the whole log, zeros for quiet servers."""
    ce = data.ce.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("ce_records"), F.sum("error_count").alias("ce_errors"),
        F.countDistinct("dimm_slot").alias("ce_dimms"),
        F.approx_count_distinct(F.xxhash64("dimm_slot", "rank_id", "bank_id", "row_addr",
                                           "col_addr")).alias("ce_cells"))
    mce = data.mce.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("mce_records"),
        F.count_if((F.col("unit") == "memory") & (F.col("severity") != "corrected"))
        .alias("mce_memory_ue"),
        F.count_if(F.col("uncorrected")).alias("mce_uncorrected"))
    kern = data.kernel.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("kernel_events"),
        F.count_if(F.col("event_class").isin("edac_ue", "mce_panic")).alias("kernel_ue"))
    asserted = F.coalesce("asserted", F.lit(True))
    sel = data.sel.filter(asserted & (F.col("sel_type") == "Memory")).groupBy("server_id").agg(
        F.count(F.lit(1)).alias("sel_memory"),
        F.count_if(F.col("event") == daily_counts.SEL_ECC_LIMIT).alias("sel_ecc_limit"))
    out = (data.servers.select("server_id").join(ce, "server_id", "left")
           .join(mce, "server_id", "left").join(kern, "server_id", "left")
           .join(sel, "server_id", "left"))
    return out.fillna({c: 0 for c in models.PROFILE_COLUMNS})


def server_error_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-server totals of CE, machine-check, kernel and BMC error signals."""
    return server_profiles(_data(spark, root))


def server_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Servers grouped into behaviour clusters by their error profiles.

    The profiles are written once before fitting: k-means passes over its
    input many times and must not recompute the log aggregation each time.
    """
    profiles = server_profiles(_data(spark, root))
    path = run_dir(spark, "server_profiles")
    write_table(profiles, path)
    return models.cluster_servers(read_written(profiles, path))


def sensor_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Readings far from their platform's normal range, by robust z-score."""
    data = _data(spark, root)
    return models.flag_sensor_anomalies(data.valid_readings(), data.servers)


def precursor_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Error-kind combinations that frequently precede memory failures."""
    data = _data(spark, root)
    return itemsets.precursor_itemsets(data.failures, itemsets.event_kinds(data))


def ordered_failure_precursors(spark: SparkSession, root: str) -> DataFrame:
    """Sequences in which kinds of errors tend to set in before memory failures."""
    data = _data(spark, root)
    return sequences.ordered_failure_precursors(data.failures, itemsets.event_kinds(data))


# Arrival times of the incremental merge job: the table is built as known at
# the first and brought up to date with rows arriving until the second.
MERGE_FROM = "2025-03-20 00:00:00"
MERGE_TO = "2025-04-10 00:00:00"


def incremental_feature_merge(spark: SparkSession, root: str) -> DataFrame:
    """Feature table built from rows arrived by one time, then upserted with later arrivals."""
    path = run_dir(spark, "feature_table")
    incremental.build_feature_table(spark, root, path, MERGE_FROM)
    incremental.merge_late_rows(spark, root, path, MERGE_FROM, MERGE_TO)
    return incremental.read_feature_table(spark, path)
