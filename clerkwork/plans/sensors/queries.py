"""Sensor queries that run against a directory of input tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from clerkwork.operators.rows import union_all
from clerkwork.operators.scratch import materialize_all
from clerkwork.operators.sequences import OrderedGroups
from clerkwork.plans.runs import run_in_new_store
from clerkwork.plans.sensors import alerts, devices, jobs, ranges, readings, spells
from clerkwork.plans.sensors.devices import RULE_COLUMNS, STATE_COLUMNS
from clerkwork.sources.tables import Tables

# Models are trained on the readings before this timestamp and evaluated on the rest.
TRAINING_CUTOFF = datetime(2025, 10, 27, tzinfo=UTC)


def _load_readings_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables["sensor_readings"], devices.rules_of(tables["tool_files"])


def _build_alert_trace(
    spark: SparkSession, data_dir: str, *extra_columns: str, all_normal: bool = False
) -> OrderedGroups:
    tables = Tables(spark, data_dir)
    lines = tables["tool_files"]
    rules, states = materialize_all(
        devices.rules_of(lines), devices.load_saved_states(lines)
    )
    device_states = devices.restore_device_states(rules, states)
    return alerts.trace_alert_state(
        tables["sensor_readings"], device_states, *extra_columns, all_normal=all_normal
    )


def device_rules_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule line's validation result, with the parsed fields for accepted lines."""
    store = run_in_new_store(jobs.load_rules, spark, data_dir)
    accepted = store.read("rules").selectExpr(
        "line_id", "'OK' AS verdict", *RULE_COLUMNS
    )
    return union_all([accepted, store.read("refused_rules").drop("line_text")])


def device_state_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's initial state and its origin (own, inherited or new)."""
    device_states = jobs.load_watched_devices(
        run_in_new_store(jobs.load_devices, spark, data_dir)
    )
    return device_states.select("device_key", "origin", *STATE_COLUMNS)


def reading_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numeric value from the response body of each successful poll."""
    return readings.tokens(Tables(spark, data_dir)["sensor_readings"])


def reading_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading as normal, abnormal or unusable according to its device's rule."""
    return readings.evaluate_readings(*_load_readings_and_rules(spark, data_dir))


def alert_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry count, alert flag and decision after each usable reading."""
    rows = _build_alert_trace(spark, data_dir, all_normal=True).rows
    return rows.select(
        "reading_id", "device_key", "retry_qty", "alert_open", "decision"
    )


def sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fault reports from a single watcher run over all readings."""
    reports = run_in_new_store(jobs.watch_sensors, spark, data_dir).read(
        "fault_reports"
    )
    return reports.drop("polled_at", "run_no")


def fault_report_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox with the ERP request payload for each fault report."""
    store = run_in_new_store(jobs.watch_sensors, spark, data_dir)
    jobs.queue_fault_reports(store)
    return store.read("outbox").drop("run_no")


def alert_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watcher's saved state after processing all readings."""
    store = run_in_new_store(jobs.watch_sensors, spark, data_dir)
    jobs.export_state(store)
    return store.read("state").select("state_key", *STATE_COLUMNS)


def alert_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count, alert count and final state per device for each daily run."""
    return (
        run_in_new_store(jobs.watch_day_by_day, spark, data_dir)
        .read("runs")
        .drop("last_taken")
    )


def alerts_any_abnormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more abnormal readings of any value, flagging those the watcher misses."""
    return spells.find_sustained_spells(*_load_readings_and_rules(spark, data_dir))


def alert_retry_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's alert count and mean alert delay for a range of retry counts."""
    return spells.sweep_retry_counts(*_load_readings_and_rules(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each alert stayed open and how many reports it suppressed."""
    return spells.build_alert_episodes(_build_alert_trace(spark, data_dir))


def machine_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping alerts from each machine's sensors into one incident per breakdown."""
    return spells.merge_episodes_into_incidents(
        spells.build_alert_episodes(
            _build_alert_trace(spark, data_dir, "machine"), "machine"
        )
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive failed polls for each sensor."""
    return spells.find_outages(Tables(spark, data_dir)["sensor_readings"])


def sensor_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's median and tail percentiles for threshold tuning."""
    return ranges.compute_value_quantiles(
        readings.values(Tables(spark, data_dir)["sensor_readings"])
    )


def sensor_range_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers among held-out readings using each sensor's learned range."""
    store = run_in_new_store(
        jobs.learn_sensor_ranges, spark, data_dir, cutoff=TRAINING_CUTOFF
    )
    return store.read("flagged").select(
        "reading_id", "device", "reading_value", "usual_low", "usual_high", "unusual"
    )


def alert_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted sustained-fault risk and actual outcome for held-out normal readings."""
    store = run_in_new_store(
        jobs.learn_early_warning, spark, data_dir, cutoff=TRAINING_CUTOFF
    )
    return store.read("risks")
