"""Tests for the sensor streams' state store contents and per-batch state access."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clerkwork import Store, Tables
from clerkwork.plans.sensors.alerts import AlertPolicy
from clerkwork.plans.sensors.jobs import export_state, watch_sensors
from clerkwork.sources.files import read_tool_files
from clerkwork.streaming import feeds, gate
from clerkwork.streaming.alerts import (
    export_stream_state,
    stream_alerts,
    read_stream_state,
)
from clerkwork.streaming.feeds import Feed
from clerkwork.streaming.sensors import stream_ingest
from tests.plants import make_sensor_tables, polls, rules, simulate_watcher
from tests.support import assert_rows, crash_at_commit, measure_task_rows


@pytest.mark.parametrize("policy", [AlertPolicy(3), AlertPolicy(4, False)], ids=str)
def test_compacted_batches_match_row_by_row_simulation(
    strained_spark, tmp_path, policy
):
    rng = Random(policy.retry_count)
    series = {
        f"M{n}": rng.choices([50, 70, 80], [n % 3, 7, 2], k=n % 24 + 1)
        for n in range(240)
    }
    series["HOT"] = rng.choices([50, 70, 80], [1, 30, 30], k=900)
    states = {
        m: (rng.choice([70, 50]), rng.randrange(-3, 6), rng.random() < 0.3)
        for m in series
    }
    trace, expected_state = simulate_watcher(series, states, policy)

    tables = make_sensor_tables(strained_spark, series, states)
    store = Store(strained_spark, str(tmp_path))
    splits = [(len(values), rng.randrange(25)) for values in series.values()]
    first_batch_mask = (
        index < split for length, split in splits for index in range(length)
    )
    in_first_batch = F.expr(
        f"reading_id IN {tuple(n for n, flag in enumerate(first_batch_mask) if flag)}"
    )
    for batch_filter in (in_first_batch, ~in_first_batch):
        tables["sensor_readings"].where(batch_filter).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        stream_alerts(
            tables, store, Feed(f"{tmp_path}/feed"), policy
        ).awaitTermination()
    expected_alerts = [row[:1] for row in trace if row[-1] == "ALERT"]
    assert_rows(store.read("fault_reports").select("reading_id"), expected_alerts)
    assert_rows(read_stream_state(store).drop("last_taken"), expected_state)


def test_batch_updates_only_its_own_keys_and_hot_key_is_compacted(
    spark, store, tmp_path
):
    feed = Feed(f"{tmp_path}/arrived-*", every_seconds=0)

    def process_batch(start: int, end: int) -> None:
        polls(spark, start, end, devices=1).write.parquet(f"{tmp_path}/held")
        (tmp_path / "held").rename(tmp_path / f"arrived-{start}")
        streams.processAllAvailable()

    streams = stream_alerts(Tables(spark, tool_files=rules(spark, 2000)), store, feed)
    try:
        process_batch(0, 60_000)
        metrics = measure_task_rows(
            spark, lambda: process_batch(60_000, 60_005), tmp_path
        )
    finally:
        streams.stop()
    assert metrics.read < 500 and metrics.shuffled < 500
    for stream in (streams.first, streams.second):
        (state,) = [p for p in stream.recentProgress if p.numInputRows][
            -1
        ].stateOperators
        assert state.numRowsUpdated == 1 and "rocksdbGetCount" in state.customMetrics
    assert spark.read.parquet(f"{store.root}/condensed/*-0000000000").count() < 30
    assert_rows(store.read("fault_reports").select("reading_id"), [(4,)])


def test_devices_share_state_keys_but_keep_independent_counts(spark, store, tmp_path):
    num_devices = 20_000
    feed = Feed(f"{tmp_path}/arrived-*", every_seconds=0)
    fifth_poll_ids = range(4 * num_devices, 4 * num_devices + 7000)
    streams = stream_alerts(
        Tables(spark, tool_files=rules(spark, num_devices)), store, feed
    )
    try:
        for start, end in [(0, 50_000), (50_000, fifth_poll_ids.stop)]:
            polls(spark, start, end, num_devices).write.parquet(f"{tmp_path}/held")
            (tmp_path / "held").rename(tmp_path / f"arrived-{start}")
            streams.processAllAvailable()
    finally:
        streams.stop()
    assert_rows(store.read("fault_reports").select("reading_id"), zip(fifth_poll_ids))
    expected_state = [
        (f"M{n}::HEAT", 70, 4 + (n < 7000), n < 7000) for n in range(num_devices)
    ]
    assert_rows(read_stream_state(store).drop("last_taken"), expected_state)
    for stream in (streams.first, streams.second):
        (state,) = [p for p in stream.recentProgress if p.numInputRows][
            -1
        ].stateOperators
        assert state.numRowsUpdated < num_devices / 4


def test_small_state_does_not_use_all_shuffle_partitions(
    spark, store, tmp_path, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    # Simulate a cluster, where shuffle partitions usually outnumber the cores.
    monkeypatch.setattr(feeds, "lasting_partitions", lambda _: 3 * num_cores)
    tables = Tables(spark, tool_files=rules(spark, 1))
    feed = Feed(f"{tmp_path}/feed")
    polls(spark, 0, 5, devices=1).write.parquet(feed.folder)
    (state,) = stream_alerts(tables, store, feed).lastProgress.stateOperators
    assert_rows(store.read("fault_reports").select("reading_id"), [(4,)])
    assert state.numShufflePartitions == num_cores


def test_incremental_reduction_selects_latest_readings(monkeypatch):
    monkeypatch.setattr(gate, "_ROWS_PER_REDUCTION", 50)
    rng = Random(1)
    is_bit_values = [True, False, None]
    rows = [
        (
            f"M{rng.randrange(20)}",
            rng.choice(is_bit_values),
            rng.randrange(9),
            rng.randrange(3),
            2**60 - n,
        )
        for n in range(1000)
    ]
    table = pa.table(
        list(zip(*rows)), ["device", "is_bit", "polled", "received", "reading_id"]
    )
    actual = pa.Table.from_batches(
        gate._select_latest_readings(iter(table.to_batches(30)))
    )
    latest_by_key = {row[:2]: row for row in sorted(rows, key=lambda row: row[2:])}
    assert_rows(latest_by_key.values(), actual)


def test_continuous_run_cleans_up_old_batches_and_loses_no_reports_on_crash(
    spark, store, tmp_path
):
    tables = Tables(spark, tool_files=rules(spark, 1))
    feed_glob = f"{tmp_path}/arrived-*"

    def process_reading(reading_id: int) -> None:
        polls(spark, reading_id, reading_id + 1, devices=1).write.parquet(
            f"{tmp_path}/held"
        )
        (tmp_path / "held").rename(tmp_path / f"arrived-{reading_id}")
        streams.processAllAvailable()

    def list_staged_batch_ids() -> list[int]:
        return sorted(
            int(path.name[-10:]) for path in tmp_path.glob("store/condensed/batch-*")
        )

    streams = stream_alerts(tables, store, Feed(feed_glob, every_seconds=0))
    try:
        for reading_id in range(4):
            process_reading(reading_id)
        assert list_staged_batch_ids() == [2, 3]
        with pytest.raises(StreamingQueryException), crash_at_commit(1):
            process_reading(4)
    finally:
        streams.stop()
    assert store.read("fault_reports").isEmpty()
    stream_alerts(tables, store, Feed(feed_glob)).awaitTermination()
    assert_rows(store.read("fault_reports").select("reading_id"), [(4,)])
    assert list_staged_batch_ids() == [3, 4]


def test_scheduled_runs_clean_up_staged_batches_and_preserve_state(
    spark, store, tmp_path
):
    tables = Tables(spark, tool_files=rules(spark, 1))
    feed = Feed(f"{tmp_path}/feed")
    for start, end in [(0, 3), (3, 6)]:
        polls(spark, start, end, devices=1).write.mode("append").parquet(feed.folder)
        stream_alerts(tables, store, feed).awaitTermination()
        assert not list(tmp_path.glob("store/condensed/batch-*"))
    assert_rows(store.read("fault_reports").select("reading_id"), [(4,)])


def test_state_survives_rule_changes_and_snapshot_seeds_new_stream(
    spark, store, tmp_path
):
    def run_stream(
        store: Store, machines: str, state_path: str, minutes: list[int]
    ) -> None:
        source = make_sensor_tables(spark, {machine: [70] * 9 for machine in "ABC"})
        lines = source["tool_files"].where(F.col("line_text").rlike(f",[{machines}],"))
        lines = lines.union(read_tool_files(spark, "states", state_path))
        new_readings = source["sensor_readings"].where(
            (F.col("reading_id") % 9).isin(minutes)
        )
        new_readings.write.mode("append").parquet(f"{store.root}-feed")
        feed = Feed(f"{store.root}-feed")
        stream_alerts(Tables(spark, tool_files=lines), store, feed).awaitTermination()

    (tmp_path / "state.csv").write_text("A::Heat,70,1,0\nB,70,3,0\nGONE::X,,2,1\n")
    run_stream(store, "AC", f"{tmp_path}/state.csv", [0])
    run_stream(store, "AB", f"{tmp_path}/state.csv", [1, 2])
    assert_rows(
        store.read("fault_reports").select("device_key", "reading_id"),
        [("B::Heat", 11)],
    )
    rejected = store.read("set_aside").select("device", "outcome")
    assert_rows(rejected, [(f"{machine}::HEAT", "NO_RULE") for machine in "BCC"])
    other_states = [
        ("B::HEAT", 70, 5, True),
        ("C::HEAT", 70, 1, False),
        ("GONE::X", None, 2, True),
    ]
    assert_rows(
        read_stream_state(store).drop("last_taken"),
        [("A::HEAT", 70, 4, False), *other_states],
    )

    export_stream_state(store, f"{tmp_path}/snapshot")
    new_store = Store(spark, f"{tmp_path}/successor")
    run_stream(new_store, "AB", f"{tmp_path}/snapshot", [3])
    assert_rows(new_store.read("fault_reports").select("reading_id"), [(3,)])
    assert_rows(
        read_stream_state(new_store).drop("last_taken"),
        [("A::HEAT", 70, 5, True), *other_states],
    )


def test_stream_resumes_from_batch_job_state_and_queues_all_reports(
    spark, store, tmp_path
):
    tables = make_sensor_tables(spark, {"Early": [70] * 5, "Late": [70] * 5})
    initial_readings = tables["sensor_readings"].where("reading_id < 8")
    watch_sensors(
        Tables(
            spark, tool_files=tables["tool_files"], sensor_readings=initial_readings
        ),
        store,
    )
    tables["sensor_readings"].write.parquet(f"{tmp_path}/feed")
    stream_alerts(
        tables, store, Feed(f"{tmp_path}/feed"), queue=True
    ).awaitTermination()
    assert_rows(store.read("outbox").select("reading_id"), [(4,), (9,)])
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    with pytest.raises(ValueError, match="alert stream"):
        export_state(store)


def test_ingestion_evicts_old_ids_and_still_writes_each_reading_exactly_once(
    spark, store, tmp_path
):
    polled_at = F.timestamp_seconds((F.col("reading_id") - 24) * 3600)
    hourly_readings = polls(spark, 0, 2403, devices=1).withColumn(
        "polled_at", polled_at
    )
    streams = []

    def ingest() -> None:
        streams.append(stream_ingest(store, Feed(f"{tmp_path}/feed")))
        streams[-1].awaitTermination()

    for predicate in ("BETWEEN 1 AND 2400", "IN (0, 1, 2399, 2401, 2402)"):
        hourly_readings.where(f"reading_id {predicate}").write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        metrics = measure_task_rows(spark, ingest, tmp_path)
    assert_rows(store.read("readings").select("reading_id"), zip(range(2403)))
    assert streams[-1].lastProgress.stateOperators[0].numRowsTotal < 20
    assert metrics.read < 200
