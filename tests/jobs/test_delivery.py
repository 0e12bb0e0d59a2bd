"""Tests for delivering a watcher's outbox. The reports and ERP responses are synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clerkwork import Store
from clerkwork.connectors import erp
from clerkwork.plans.sensors import jobs
from clerkwork.plans.sensors.faults import ReportSettings
from tests.support import assert_rows, crash_at_commit, measure_task_rows

SINGLE_ATTEMPT_DELIVERY = erp.DeliveryConfig(connections=1, attempts=1)


def queue(watcher: Store, start: int, end: int) -> None:
    """Simulate a watcher run that enqueues reports for machines M<start> to M<end> (exclusive)."""
    placeholder_columns = dict.fromkeys(
        ["reg_date", "contract", "err_descr", "err_descr_lo"], F.lit("-")
    )
    machines = watcher.spark.range(start, end, numPartitions=1)
    reports = machines.selectExpr(
        "id AS reading_id", "'M' || id AS object_id"
    ).withColumns(placeholder_columns)
    with watcher.transaction() as transaction:
        run_no = jobs.record_reports(watcher, transaction, reports, reports.limit(0))
        jobs.enqueue_pending_reports(watcher, transaction, run_no, ReportSettings())


def make_fake_sender(log_path: Path, locked: str = "") -> erp.Send:
    """Return a sender that logs each report's machine and returns a lock error for `locked`."""

    def send(change: dict) -> str | None:
        machine = change["attr"].split("MCH_CODE\x1f")[1].split("\x1e")[0]
        with log_path.open("a") as log_file:
            print(machine, file=log_file)
        return "locked by another user" if machine == locked else None

    return send


def test_delivery_reads_only_new_reports_and_writes_nothing_when_idle(
    spark, store, tmp_path
):
    watcher = store.child("watcher")

    def deliver() -> None:
        erp.deliver_reports(
            watcher, store, lambda _change: None, SINGLE_ATTEMPT_DELIVERY
        )

    for start, end in [(0, 5000), (5000, 5005)]:
        queue(watcher, start, end)
        metrics = measure_task_rows(spark, deliver, tmp_path)
    assert metrics.read < 50 and metrics.shuffled < 50
    assert measure_task_rows(spark, deliver, tmp_path) == (0, 0, 0)
    assert_rows(
        store.read("outcomes").groupBy("outcome").count(), [("DELIVERED", 5005)]
    )

    part = spark.range(1).selectExpr("'a' AS objid", "'1' AS objversion", "'x' AS attr")
    args = (
        erp.build_update_changes(part, "part"),
        store,
        lambda _change: None,
        SINGLE_ATTEMPT_DELIVERY,
    )
    assert measure_task_rows(spark, lambda: erp.deliver(*args), tmp_path).shuffled < 50


def test_delivery_after_crash_skips_delivered_reports_and_retries_locked_ones(
    store, tmp_path
):
    watcher = store.child("watcher")
    log_path = tmp_path / "sent.txt"
    queue(watcher, 0, 2)
    with pytest.raises(InterruptedError), crash_at_commit(2):
        erp.deliver_reports(
            watcher,
            store,
            make_fake_sender(log_path, locked="M1"),
            SINGLE_ATTEMPT_DELIVERY,
        )
    queue(watcher, 2, 3)
    erp.deliver_reports(
        watcher, store, make_fake_sender(log_path, locked="M1"), SINGLE_ATTEMPT_DELIVERY
    )
    assert_rows(store.read("undelivered_reports").select("outcome"), [("LOCKED",)])

    erp.deliver_reports(
        watcher, store, make_fake_sender(log_path), SINGLE_ATTEMPT_DELIVERY
    )
    assert Counter(log_path.read_text().split()) == {"M0": 1, "M1": 3, "M2": 1}
    assert_rows(store.read("outcomes").select("outcome"), [("DELIVERED",)] * 3)
    assert store.read("undelivered_reports").isEmpty()

    with pytest.raises(ValueError, match="not those of"):
        erp.deliver_reports(store.child("other"), store, make_fake_sender(log_path))
    with pytest.raises(ValueError, match="ends at run 2"):
        jobs.read_outbox_after_run(watcher, 3)
