"""Test streaming jobs against out-of-order data, duplicates across batches, and crashes."""

from __future__ import annotations

from functools import partial
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clerkwork import Tables
from clerkwork.streaming import alerts, invoices, payments, registry, sensors
from clerkwork.streaming.feeds import Feed
from clerkwork.streaming.handover import StagingQueue
from tests import brute_force
from tests.plants import polls, rules
from tests.support import (
    make_arrow_table,
    assert_rows,
    crash_at_commit,
    run_reference_sql,
    read_table_rows,
)


@pytest.fixture
def deliver(tmp_path: Path):
    """Feed three batches to a stream, injecting a crash before one commit and right after another."""
    feed = Feed(str(tmp_path / "feed"))
    file_ids = count()
    Path(feed.folder).mkdir()

    def run_batches(start_stream, table: str, batches: list[list[dict]]) -> None:
        for batch, crash_point in zip(batches, [None, "before", "after"], strict=True):
            pq.write_table(
                make_arrow_table(table, batch),
                f"{feed.folder}/{next(file_ids)}.parquet",
            )
            if crash_point is not None:
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    with crash_at_commit(1, after=crash_point == "after"):
                        start_stream(feed).awaitTermination()
            start_stream(feed).awaitTermination()

    return run_batches


def load_shuffled_batches(data_dir: str, table: str) -> list[list[dict]]:
    rows = read_table_rows(data_dir, table)
    Random(2).shuffle(rows)
    return [rows[offset::3] for offset in range(3)]


def test_alerts_tolerate_crashes_and_duplicate_delivery(
    spark, store, odd_data, deliver
):
    rows = read_table_rows(odd_data, "sensor_readings")
    arrival_times = sorted(row["received_at"] for row in rows)
    batches = [[], [], []]
    for row in rows:
        batches[sum(row["received_at"] > arrival_times[i] for i in (25, 500))].append(
            row
        )
    batches[2] += batches[0]
    start_stream = partial(alerts.stream_alerts, Tables(spark, odd_data), store)
    deliver(start_stream, "sensor_readings", batches)
    expected = run_reference_sql("sensor_alerts_stream", odd_data)
    assert_rows(store.read("fault_reports").select(*expected.column_names), expected)
    outcomes = store.read("set_aside").select("outcome").distinct()
    assert_rows(outcomes, zip(["FAILED", "NO_RULE", "STALE", "UNREADABLE"]))


def test_alerts_recover_from_crash_after_staging(spark, store, tmp_path, monkeypatch):
    start_stream = partial(
        alerts.stream_alerts, Tables(spark, tool_files=rules(spark, 1)), store
    )
    feed = Feed(f"{tmp_path}/feed")
    original_put = StagingQueue.put
    polls(spark, 0, 3, devices=1).write.parquet(feed.folder)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDiv"
    ):
        patch.setattr(StagingQueue, "put", lambda *args: original_put(*args) or 1 / 0)
        start_stream(feed)
    polls(spark, 0, 6, devices=1).write.mode("append").parquet(feed.folder)
    start_stream(feed).awaitTermination()
    assert_rows(store.read("fault_reports").select("reading_id"), [(4,)])


def test_readings_are_ingested_exactly_once(store, odd_data, deliver):
    batches = load_shuffled_batches(odd_data, "sensor_readings")
    deliver(partial(sensors.stream_ingest, store), "sensor_readings", batches)
    assert_rows(
        sensors.read_ingest_counts(store),
        run_reference_sql("reading_ingest_stream", odd_data),
    )
    assert list(
        Path(store.folders("readings")[0]).glob("poll_date=2025-10-25/*.parquet")
    )


def test_hourly_metrics_handle_late_and_duplicate_readings(
    spark, store, odd_data, deliver
):
    start_stream = partial(sensors.stream_hourly, Tables(spark, odd_data), store)
    deliver(
        start_stream,
        "sensor_readings",
        load_shuffled_batches(odd_data, "sensor_readings"),
    )
    assert_rows(
        sensors.read_hourly_metrics(store),
        run_reference_sql("sensor_hourly_stream", odd_data),
    )


def test_status_lines_are_processed_exactly_once(store, odd_data, deliver):
    batches = load_shuffled_batches(odd_data, "tool_files")
    deliver(partial(invoices.stream_statuses, store), "tool_files", batches)
    assert_rows(
        store.read("statuses"), run_reference_sql("invoice_status_stream", odd_data)
    )
    line_count = sum(
        row["file_kind"] == "invoice_status" for batch in batches for row in batch
    )
    valid_count = len(run_reference_sql("invoice_status_documents", odd_data))
    assert store.read("quarantine").count() == line_count - valid_count


def test_registry_reports_match_searches_in_any_arrival_order(store, odd_data, deliver):
    batches = load_shuffled_batches(odd_data, "registry_calls")
    deliver(partial(registry.stream_results, store), "registry_calls", batches)
    assert_rows(store.read("results"), brute_force.registry_lookup_results(odd_data))


def test_late_payments_use_check_date_index_without_rebuilding(
    spark, store, odd_data, deliver
):
    start_stream = partial(payments.stream_checks, Tables(spark, odd_data), store)
    deliver(
        start_stream, "payment_items", load_shuffled_batches(odd_data, "payment_items")
    )
    assert_rows(store.read("results"), brute_force.whitelist_payment_check(odd_data))
    assert len(list(Path(store.root, "index", "hashes").glob("build=*"))) == 1


def test_running_stream_processes_one_new_file_per_micro_batch(
    store, odd_data, tmp_path
):
    feed = Feed(str(tmp_path / "feed"), every_seconds=0, files_per_batch=1)
    Path(feed.folder).mkdir()
    stream = invoices.stream_statuses(store, feed)
    try:
        for file_id, batch in enumerate(load_shuffled_batches(odd_data, "tool_files")):
            pq.write_table(
                make_arrow_table("tool_files", batch), tmp_path / "unfinished"
            )
            (tmp_path / "unfinished").rename(f"{feed.folder}/{file_id}.parquet")
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert len(store.folders("quarantine")) == 3
    assert_rows(
        store.read("statuses"), run_reference_sql("invoice_status_stream", odd_data)
    )
