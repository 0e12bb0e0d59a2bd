from __future__ import annotations

import json
import re
from datetime import date

import pytest

from clerkwork import Store, Tables
from clerkwork.plans.whitelist import checks, jobs, lists
from clerkwork.plans.whitelist.imports import list_removable
from clerkwork.plans.whitelist.index import load_index
from tests import brute_force
from tests.support import assert_rows, physical_plan, make_tables, measure_task_rows

FIRST = date(2025, 10, 23)
SECOND = date(2025, 10, 24)


def make_whitelist_tables(spark, *entries: tuple[date, str]) -> Tables:
    """Build tables with one document per entry, plus one synthetic unparseable document."""
    bodies = [
        (day, json.dumps({"skrotyPodatnikowCzynnych": [entry]}))
        for day, entry in entries
    ]
    rows = (
        {"file_id": n, "list_date": day, "body": body}
        for n, (day, body) in enumerate([(FIRST, "<html>"), *bodies])
    )
    return make_tables(spark, whitelist_files=rows)


def entries(index: lists.Index):
    return index.hashes.select("list_date", "entry_hash")


def test_build_index_reuses_unchanged_days_and_rebuilds_changed_days(spark, store):
    first_build_files = jobs.build_index(
        make_whitelist_tables(spark, (FIRST, "a")), store
    ).documents.inputFiles()
    published = [(FIRST, "a")]
    for new_entries in ([], [(SECOND, "b")], [(SECOND, "late")]):
        published += new_entries
        index = jobs.build_index(make_whitelist_tables(spark, *published), store)
        assert_rows(entries(index), published)
        assert load_index(store, [FIRST]).documents.inputFiles() == first_build_files
    assert_rows(index.quarantine.select("body"), [("<html>",)])

    blank_entry = (date(2025, 10, 25), " ")
    latest_index = jobs.build_index(
        make_whitelist_tables(spark, *published, blank_entry), store, keep_newest=True
    )
    assert_rows(entries(latest_index), published[1:])
    list_removable(store)
    removable_dates = (
        store.read("removable").where("path LIKE '%/hashes/%'").select("list_date")
    )
    assert_rows(removable_dates, [(FIRST,), (SECOND,)])


def test_audit_reports_list_with_mismatched_date(spark, store, caplog):
    body = {
        "naglowek": {"dataGenerowaniaDanych": " 20251023"},
        "skrotyPodatnikowCzynnych": ["a"],
    }
    days = enumerate([FIRST, SECOND])
    files = [
        {"file_id": n, "list_date": day, "body": json.dumps(body)} for n, day in days
    ]
    jobs.audit_days(make_tables(spark, whitelist_files=files, payment_items=[]), store)
    findings = store.read("days").select("list_date", "finding")
    assert_rows(findings, [(FIRST, "OK"), (SECOND, "WRONG_DATE")])
    assert_rows(store.read("misdated"), [(1, SECOND, " 20251023")])
    assert str(SECOND) in caplog.text


def test_rebuilds_day_after_failed_build(spark, store, monkeypatch):
    tables = make_whitelist_tables(spark, (FIRST, "a"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lists, "numbered_masks", lambda _files: 1 / 0)
        jobs.build_index(tables, store)
    assert store.names() == []
    assert_rows(entries(jobs.build_index(tables, store)), [(FIRST, "a")])


def test_full_check_after_single_proposal_check_keeps_one_result_per_item(
    spark, store, odd_data
):
    tables = Tables(spark, odd_data)
    expected = brute_force.whitelist_payment_check(odd_data)
    proposal_key = expected[0][1:3]
    jobs.check_payments(tables, store, *proposal_key)
    assert_rows(
        store.read("results"), [row for row in expected if row[1:3] == proposal_key]
    )

    jobs.check_payments(tables, store)
    assert_rows(store.read("results"), expected)
    expected_totals = [
        *map(sum, list(zip(*brute_force.whitelist_proposal_summary(odd_data)))[2:-1])
    ]
    assert_rows(store.read("totals"), [(*expected_totals, False)])
    assert store.read("skipped").count() == store.read("totals").first().skipped > 0


def test_write_back_is_idempotent(spark, store, odd_data):
    items = Tables(spark, odd_data)["payment_items"]
    jobs.write_back_verdicts(Tables(spark, odd_data), store)
    first_result = store.read("payment_items")
    assert_rows(first_result.select(*items.columns), items)
    changed = first_result.where("verdict IS NOT NULL").select(
        "objid", "objversion", "verdict", "evidence"
    )
    assert_rows(changed, store.read("changes").drop("attr"))
    jobs.write_back_verdicts(Tables(spark, odd_data, payment_items=first_result), store)
    assert_rows(store.read("payment_items"), first_result)


def test_mask_lookup_uses_equi_join_and_probe_is_hashed_once(spark, store, odd_data):
    items, index = jobs.load_items_and_index(Tables(spark, odd_data), store)
    plan = physical_plan(checks.join_candidate_masks(items, index.masks))
    assert "NestedLoop" not in plan
    assert "Cartesian" not in plan
    probes = checks.with_probe_hash(items, index.days, "account")
    matches = probes.join(index.hashes, probes.probe_hash == index.hashes.entry_hash)
    assert physical_plan(matches).count("sha2(") == 1


def test_new_session_reuses_indexed_day_without_reparsing(
    spark, store, odd_data, monkeypatch
):
    jobs.build_index(Tables(spark, odd_data), store.child("shared"), buckets=5)
    (table_name,) = (
        table.name for table in spark.catalog.listTables(pattern="account_index_*_5")
    )
    layout = {
        c.name: (c.isPartition, c.isBucket)
        for c in spark.catalog.listColumns(table_name)
    }
    assert (layout["list_date"], layout["entry_hash"]) == ((True, False), (False, True))

    spark.sql(f"DROP TABLE {table_name}")
    monkeypatch.delattr(lists, "parse_documents")
    reopened_store = Store(spark.newSession(), store.root)
    jobs.check_payments(
        Tables(reopened_store.spark, odd_data),
        reopened_store,
        index_store=reopened_store.child("shared"),
    )
    assert_rows(
        reopened_store.read("results"), brute_force.whitelist_payment_check(odd_data)
    )


def test_build_index_shuffles_each_hash_once_and_writes_one_file_per_bucket(
    spark, store, tmp_path
):
    body = json.dumps(
        {"skrotyPodatnikowCzynnych": [*map(str, range(3000)), *["hot"] * 3000]}
    )
    files = [
        {"file_id": day.day, "list_date": day, "body": body} for day in (FIRST, SECOND)
    ]
    tables = make_tables(spark, whitelist_files=files)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    metrics = measure_task_rows(
        spark, lambda: jobs.build_index(tables, store, buckets=num_buckets), tmp_path
    )
    hashes = load_index(store).hashes
    assert hashes.count() == 6002 and metrics.shuffled < 6100
    assert len(hashes.inputFiles()) == 2 * num_buckets


def test_bucketed_index_is_joined_without_shuffle(
    strained_spark, odd_data, tmp_path, monkeypatch
):
    tables = Tables(strained_spark, odd_data)
    store = Store(strained_spark, str(tmp_path))
    jobs.build_index(tables, store, buckets=3)
    items, index = jobs.load_items_and_index(tables, store)
    monkeypatch.setattr(checks, "materialize", lambda df: df)
    monkeypatch.setattr(checks, "lookup_join", lambda df, *args, **_: df.join(*args))
    for max_broadcast_rows, join_strategy in [
        (10**6, "ShuffledHashJoin"),
        (0, "SortMergeJoin"),
    ]:
        monkeypatch.setattr(checks, "MAX_BROADCAST_ROWS", max_broadcast_rows)
        plan = physical_plan(
            checks.compute_account_verdicts(checks.filter_checkable_items(items), index)
        )
        scans = re.findall(r"FileScan parquet \S*account_index.*", plan)
        assert len(scans) == plan.count(f"{join_strategy} [probe_hash") >= 2
        assert all("Bucketed: true" in scan for scan in scans)
        assert not re.search(r"Exchange.*entry_hash", plan)
