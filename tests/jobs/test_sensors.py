from __future__ import annotations

import os
from datetime import date
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clerkwork import Store, Tables
from clerkwork.operators.filesystem import FileSystem
from clerkwork.plans.sensors import alerts, devices, faults, jobs
from clerkwork.plans.sensors.alerts import AlertPolicy
from clerkwork.plans.sensors.devices import STATE_COLUMNS
from clerkwork.plans.sensors.queries import TRAINING_CUTOFF
from clerkwork.sources.files import read_tool_files
from tests.brute_force import select_columns, stated
from tests.plants import make_sensor_tables, simulate_watcher
from tests.support import (
    make_arrow_table,
    assert_rows,
    crash_at_commit,
    run_reference_sql,
    read_table_rows,
    utc,
)
from tests.tolerances import area_under_roc


def select_trace_rows(tables: Tables, policy: AlertPolicy):
    lines = tables["tool_files"]
    restored_states = devices.restore_device_states(
        devices.rules_of(lines), devices.load_saved_states(lines)
    )
    trace = alerts.trace_alert_state(
        tables["sensor_readings"], restored_states, policy=policy, all_normal=True
    )
    return trace.rows.select("reading_id", "retry_qty", "alert_open", "decision")


def test_alert_trace_matches_hand_computed_example(spark):
    tables = make_sensor_tables(spark, {"M": [70, 70, 70, 80, 80, 50, 70, 70]})
    retries = [1, 2, 2, 1, 2, 0, 1, 2]
    is_open = [False, True, True, True, True, False, False, True]
    decisions = [None, "ALERT", "SKIP", None, "SKIP", None, None, "ALERT"]
    assert_rows(
        select_trace_rows(tables, AlertPolicy(2)),
        zip(range(8), retries, is_open, decisions),
    )


@pytest.mark.parametrize(
    "policy", [AlertPolicy(1), AlertPolicy(3), AlertPolicy(4, False)], ids=str
)
def test_alerts_on_sliced_series_match_sequential_simulation(
    strained_spark, tmp_path, policy
):
    rng = Random(policy.retry_count)
    series = {
        f"M{n}": rng.choices([50, 70, 80], [n % 9, 7, 1], k=3 * n + 1)
        for n in range(30)
    }
    states = {
        m: (rng.choice([70, 50]), rng.randrange(-1, 6), rng.random() < 0.3)
        for m in series
    }
    expected_trace, expected_states = simulate_watcher(series, states, policy)

    tables = make_sensor_tables(strained_spark, series, states)
    store = Store(strained_spark, str(tmp_path))
    assert_rows(select_trace_rows(tables, policy), expected_trace)
    jobs.watch_sensors(tables, store, policy)
    expected_alerts = [row[:1] for row in expected_trace if row[-1] == "ALERT"]
    assert_rows(store.read("fault_reports").select("reading_id"), expected_alerts)
    assert_rows(store.read("state").drop("origin", "last_taken"), expected_states)


def test_reports_are_unaffected_by_dry_runs_crashes_and_replayed_readings(
    spark, store, odd_data
):
    tables = Tables(spark, odd_data)
    expected = run_reference_sql("sensor_alerts", odd_data)
    jobs.watch_sensors(tables, store, dry_run=True)
    assert_rows(store.read("preview").drop("polled_at"), expected)
    assert store.names() == ["preview"]

    early_readings = tables["sensor_readings"].where(
        F.col("polled_at") < utc("2025-10-25 06:00")
    )
    jobs.watch_sensors(Tables(spark, odd_data, sensor_readings=early_readings), store)
    jobs.queue_fault_reports(store)
    with pytest.raises(InterruptedError), crash_at_commit(2):
        jobs.watch_sensors(tables, store)
    jobs.watch_sensors(tables, store)
    for after_commit in (False, True):
        with pytest.raises(InterruptedError), crash_at_commit(1, after_commit):
            jobs.queue_fault_reports(store)
    jobs.queue_fault_reports(store)

    assert_rows(store.read("fault_reports").drop("polled_at", "run_no"), expected)
    assert_rows(
        store.read("outbox").drop("run_no"),
        run_reference_sql("fault_report_payloads", odd_data),
    )
    invalid_readings = [
        row
        for row in stated("reading_evaluate", odd_data)
        if row["reading_value"] is None
    ]
    quarantined = store.read("set_aside").select("reading_id", "outcome")
    assert_rows(quarantined, select_columns(invalid_readings, "reading_id", "outcome"))
    assert_rows(store.read("skipped_state_lines").select("line_text"), [("short,1",)])

    jobs.export_state(store)
    snapshot_dir = f"{store.root}/state_files"
    text = "".join(
        file.read_text() for file in sorted(Path(snapshot_dir).glob("*.txt"))
    )
    keys = [line.split(",")[0] for line in text.splitlines()]
    assert keys == sorted(keys)
    loaded_states = devices.load_saved_states(
        read_tool_files(spark, "states", snapshot_dir)
    )
    assert_rows(
        loaded_states.drop("last_taken"),
        run_reference_sql("alert_state_snapshot", odd_data),
    )


def test_daily_runs_resume_after_crash(spark, store, odd_data):
    tables = Tables(spark, odd_data)
    jobs.watch_day_by_day(tables, store, last_day=date(2025, 10, 24))
    assert_rows(
        store.read("runs").select("run_date").distinct(), [(date(2025, 10, 24),)]
    )
    with pytest.raises(InterruptedError), crash_at_commit(2):
        jobs.watch_day_by_day(tables, store)
    jobs.watch_day_by_day(tables, store)
    assert_rows(
        store.read("runs").drop("last_taken"),
        run_reference_sql("alert_daily_runs", odd_data),
    )
    reports = store.read("fault_reports").drop("polled_at", "run_no")
    assert_rows(reports, run_reference_sql("sensor_alerts", odd_data))


@pytest.mark.parametrize("watch", [jobs.watch_sensors, jobs.watch_day_by_day])
def test_late_arriving_readings_are_processed_or_quarantined(
    spark, store, tmp_path, watch
):
    source = make_sensor_tables(spark, {"Late": [70] * 6, "Prompt": [50, 50]})
    input_dir = tmp_path / "arrived 100%"
    tables = Tables(spark, str(input_dir), tool_files=source["tool_files"])
    for batch_filter in ("reading_id IN (0, 7)", "reading_id < 7", "false"):
        batch = source["sensor_readings"].where(batch_filter).coalesce(1)
        batch.write.mode("append").parquet(f"{input_dir}/sensor_readings.parquet")
        watch(tables, store)
    assert_rows(store.read("fault_reports").select("reading_id"), [(4,)])
    assert_rows(store.read("set_aside").select("reading_id", "outcome"), [(6, "STALE")])
    if store.has("runs"):
        runs = store.read("runs").select(
            "device_key", "readings", "alerts", "alert_open"
        )
        assert_rows(runs, [("Late::Heat", 6, 1, True), ("Prompt::Heat", 1, 0, False)])


def test_backlog_in_small_batches_produces_same_alerts_as_single_pass(
    spark, store, odd_data, tmp_path
):
    rows = read_table_rows(odd_data, "sensor_readings")
    readings_dir = tmp_path / "sensor_readings.parquet"
    readings_dir.mkdir()
    for i in range(3):
        pq.write_table(
            make_arrow_table("sensor_readings", rows[i::3]), readings_dir / str(i)
        )
    os.utime(readings_dir / "1", (1e9, 1e9))
    tables = Tables(
        spark, str(tmp_path), tool_files=Tables(spark, odd_data)["tool_files"]
    )
    jobs.watch_sensors(tables, store, bytes_per_batch=1)
    assert len(store.child("intake").folders("readings")) == 3
    reports = store.read("fault_reports").drop("polled_at", "run_no")
    assert_rows(reports, run_reference_sql("sensor_alerts", odd_data))


def test_single_file_source_is_reread_when_overwritten(spark, store, tmp_path):
    source = make_sensor_tables(spark, {"M": [70] * 6})
    for num_readings in (3, 6):
        readings = source["sensor_readings"].where(f"reading_id < {num_readings}")
        pq.write_table(readings.toArrow(), tmp_path / "sensor_readings.parquet")
        jobs.watch_sensors(
            Tables(spark, str(tmp_path), tool_files=source["tool_files"]), store
        )
    assert_rows(store.read("fault_reports").select("reading_id"), [(4,)])
    assert_rows(store.read("set_aside"), [])


def test_snapshot_write_is_atomic_when_any_rename_fails(spark, tmp_path, monkeypatch):
    def save_snapshot(retries: int) -> None:
        state = spark.createDataFrame(
            [("M", 7.0, retries, True)], ["state_key", *STATE_COLUMNS]
        )
        jobs.write_snapshot(state.coalesce(1), snapshot_dir)

    def load_retry_count() -> int:
        return (
            devices.load_saved_states(read_tool_files(spark, "states", snapshot_dir))
            .first()
            .retry_qty
        )

    def failing_move(*args) -> None:
        if next(rename_counter) == fail_at:
            raise InterruptedError
        original_move(*args)

    snapshot_dir = f"{tmp_path}/snapshot"
    original_move = FileSystem.move
    save_snapshot(0)
    for retries, fail_at, expected in [(1, 1, 0), (2, 2, 2), (3, 1, 2), (4, 3, 4)]:
        rename_counter = count(1)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(FileSystem, "move", failing_move)
            save_snapshot(retries)
        assert load_retry_count() == expected
    save_snapshot(5)
    assert load_retry_count() == 5


def test_snapshot_round_trips_state_keys_with_special_characters(
    spark, store, tmp_path
):
    keys = ["M::HEAT", "M::HEAT, TOP", "#7::HEAT", ";::A", "M::TWO\nLINES"]
    states = [
        (key, value, 3, True) for key, value in zip(keys, [0.1, None, 1e-9, 2.0, 3.0])
    ]
    for state_rows in (states[:2], states):
        store.publish(
            state=spark.createDataFrame(state_rows, ["state_key", *STATE_COLUMNS])
        )
        jobs.export_state(store, f"{tmp_path}/snapshot")
    loaded_states = devices.load_saved_states(
        read_tool_files(spark, "states", f"{tmp_path}/snapshot")
    )
    assert_rows(loaded_states.drop("last_taken"), states)


def test_payload_omits_only_optional_fields_when_empty(spark):
    columns = [
        "reading_id",
        "reg_date",
        "contract",
        "err_descr",
        "object_id",
        "err_descr_lo",
    ]
    settings = faults.ReportSettings(reported_by="ANN", pm_type="", connection_type="")
    attr = (
        faults.build_payloads(spark.createDataFrame([columns], columns), settings)
        .first()
        .attr
    )
    assert "REPORTED_BY_ID\x1fANN\x1e" in attr
    assert attr.endswith("SOURCE_ID\x1f\x1eSOURCE\x1f\x1e")


def test_risk_scores_do_not_depend_on_future_readings(spark, store, medium_data):
    tables = Tables(spark, medium_data)
    jobs.learn_early_warning(tables, store, TRAINING_CUTOFF)
    model = store.read("model")
    risks = store.read("risks")
    exact_auc = area_under_roc(risks.toArrow().to_pylist())
    assert store.read("quality").first().area_under_roc == pytest.approx(
        exact_auc, abs=0.002
    )

    early_readings = tables["sensor_readings"].where(
        F.col("polled_at") < utc("2025-10-27 09:00")
    )
    truncated_tables = Tables(spark, medium_data, sensor_readings=early_readings)
    jobs.learn_early_warning(truncated_tables, store, TRAINING_CUTOFF)
    assert_rows(store.read("model"), model)
    expected_risks = risks.join(early_readings, "reading_id", "semi").drop(
        "fault_ahead"
    )
    assert_rows(store.read("risks").drop("fault_ahead"), expected_risks)
