from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clerkwork import Tables
from clerkwork.plans.invoices import jobs
from clerkwork.plans.invoices.queries import MODEL_CUTOFF
from tests.brute_force import by, stated
from tests.support import (
    assert_rows,
    crash_at_commit,
    read_rows_in_file_order,
    run_reference_sql,
    read_table_rows,
)


def test_awaiting_invoices_are_written_in_descending_id_order(spark, store, odd_data):
    jobs.list_awaiting_invoices(Tables(spark, odd_data), store)
    ids = [row["invoice_id"] for row in read_rows_in_file_order(store, "awaiting")]
    assert ids == sorted(ids, reverse=True)


def test_rerun_appends_only_new_requests_to_outbox(spark, store, odd_data):
    tables = Tables(spark, odd_data)
    first_batch = tables["supplier_invoices"].where("company = 'K1'")
    jobs.request_approvals(
        Tables(spark, odd_data, supplier_invoices=first_batch), store
    )
    for after_commit in (False, True):
        with pytest.raises(InterruptedError), crash_at_commit(1, after_commit):
            jobs.request_approvals(tables, store)
    jobs.request_approvals(tables, store)
    files = Path(store.root, "outbox").rglob("*.txt")
    bodies = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    expected = run_reference_sql("invoice_approval_requests", odd_data)
    assert_rows(bodies, expected.drop_columns("request_body"))


def test_accepted_invoices_are_authorized_once(spark, store, odd_data):
    tables = Tables(spark, odd_data)
    outcomes = stated("invoice_approval_sync", odd_data)
    accepted_ids = [row["objid"] for row in outcomes if row["outcome"] == "AUTHORIZE"]
    invoices_by_id = by(read_table_rows(odd_data, "supplier_invoices"), "objid")
    for step in (
        step
        for objid in accepted_ids
        for step in invoices_by_id[objid]["auth_steps"]
        if step
    ):
        if step["objstate"] == "Unacknowledged":
            step["objstate"] = "Acknowledged"

    jobs.sync_approvals(tables, store)
    jobs.sync_approvals(tables, store)
    assert_rows(
        store.read("outcomes"), [r for r in outcomes if r["objid"] not in accepted_ids]
    )
    assert_rows(store.read("authorized").select("objid"), zip(accepted_ids))
    assert_rows(store.read("supplier_invoices"), invoices_by_id.values())
    unmatched = [
        r
        for r in stated("invoice_status_latest", odd_data)
        if r["objid"] not in invoices_by_id
    ]
    assert_rows(store.read("unknown_invoices"), unmatched)
    line_count = tables["tool_files"].where("file_kind = 'invoice_status'").count()
    valid_count = len(stated("invoice_status_documents", odd_data))
    assert store.read("quarantine").count() == line_count - valid_count


def test_delay_model_beats_median_baseline_without_data_leakage(
    spark, store, medium_data
):
    tables = Tables(spark, medium_data)
    jobs.model_delays(tables, store, MODEL_CUTOFF)
    errors = store.read("errors").first()
    paces = store.read("paces")
    assert errors.model_error < 0.7 * errors.median_error

    before_cutoff = tables["supplier_invoices"].where(
        F.col("arrived_at") < MODEL_CUTOFF
    )
    jobs.model_delays(
        Tables(spark, medium_data, supplier_invoices=before_cutoff), store, MODEL_CUTOFF
    )
    assert_rows(store.read("paces"), paces)
