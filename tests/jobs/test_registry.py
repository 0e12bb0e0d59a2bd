from __future__ import annotations

from datetime import timedelta

import pytest

from clerkwork import Tables
from clerkwork.plans.registry import jobs
from clerkwork.plans.registry.queries import RUN_TIME
from clerkwork.plans.registry.sync import PROPERTY_KEY
from tests import brute_force
from tests.support import assert_rows, crash_at_commit, read_rows_in_file_order


def test_sync_fills_missing_properties_once_without_overwriting(spark, store, odd_data):
    tables = Tables(spark, odd_data)
    jobs.sync_registry(tables, store, RUN_TIME)
    changes = store.read("changes")
    merged = store.read("party_properties")
    assert_rows(store.read("counters"), brute_force.registry_sync_summary(odd_data))
    assert_rows(store.read("cache"), brute_force.registry_cache_upsert(odd_data))
    unchanged = tables["party_properties"].join(changes, PROPERTY_KEY, "anti")
    assert_rows(merged, changes.select(*merged.columns).unionByName(unchanged))
    assert store.read("unreadable_replies").count() > 0
    assert store.read("unreadable_cache_lines").count() > 0

    jobs.sync_registry(tables, store, RUN_TIME)
    assert_rows(store.read("changes"), changes)
    jobs.sync_registry(tables, store, RUN_TIME + timedelta(days=1), cache_days=31)
    assert_rows(store.read("changes"), [])
    assert_rows(store.read("party_properties"), merged)


def test_interrupted_cache_refresh_resumes_on_restart(spark, store, small_data):
    tables = Tables(spark, small_data)
    expected = brute_force.registry_cache_upsert(small_data)
    with pytest.raises(InterruptedError), crash_at_commit(3):
        jobs.refresh_cache(tables, store, RUN_TIME)
    upserted_count = store.read("cache").where("effect <> 'KEPT'").count()
    assert 0 < upserted_count < sum(row[-1] != "KEPT" for row in expected)
    jobs.refresh_cache(tables, store, RUN_TIME)
    assert_rows(store.read("cache"), expected)


def test_work_list_contains_all_candidates_sorted_when_cache_is_empty(
    spark, store, small_data
):
    non_cache_lines = Tables(spark, small_data)["tool_files"].where(
        "file_kind <> 'cache'"
    )
    jobs.plan_lookups(
        Tables(spark, small_data, tool_files=non_cache_lines), store, RUN_TIME
    )
    candidates = sorted(
        row["nip"] for row in brute_force.stated("registry_candidates", small_data)
    )
    assert [
        row["nip"] for row in read_rows_in_file_order(store, "work_list")
    ] == candidates


def test_sync_rerun_ingests_new_responses(spark, store, small_data):
    tables = Tables(spark, small_data)
    tables_without_responses = Tables(
        spark, small_data, registry_calls=tables["registry_calls"].limit(0)
    )
    for inputs in (tables_without_responses, tables):
        jobs.sync_registry(inputs, store, RUN_TIME)
    assert_rows(
        store.read("changes").drop("attr"), brute_force.registry_sync(small_data)
    )


def test_on_demand_sync_of_each_tax_id_matches_full_sync(spark, store, odd_data):
    tables = Tables(spark, odd_data)
    outcomes = brute_force.registry_gap_outcomes(odd_data)
    changes = brute_force.registry_sync(odd_data)
    cache = jobs.open_cache(tables, store)
    before = {"party_properties": tables["party_properties"], "cache": cache}
    for i, nip in enumerate(sorted({row[5] for row in changes}, reverse=True)):
        jobs.sync_on_demand(tables, store, RUN_TIME, f"pl {nip[:3]}-{nip[3:]}")
        assert_rows(store.read("outcomes"), [row for row in outcomes if row[3] == nip])
        if not i:
            new_rows = {
                name: store.read(name).exceptAll(df) for name, df in before.items()
            }
            nip_changes = [row[:5] for row in changes if row[5] == nip]
            assert_rows(
                new_rows["party_properties"].select(*PROPERTY_KEY, "prop_value"),
                nip_changes,
            )
            assert {row.nip for row in new_rows["cache"].collect()} <= {nip}
    filled_properties = store.read("party_properties").exceptAll(
        before["party_properties"]
    )
    assert i > 0
    assert_rows(
        filled_properties.select(*PROPERTY_KEY, "prop_value"),
        [row[:5] for row in changes],
    )


@pytest.mark.parametrize(
    ("tax_id", "reason"), [("5252248480", "valid"), ("2222222222", "lacks")]
)
def test_on_demand_sync_rejects_ineligible_tax_id(
    spark, store, odd_data, tax_id, reason
):
    with pytest.raises(ValueError, match=reason):
        jobs.sync_on_demand(Tables(spark, odd_data), store, RUN_TIME, tax_id)
    assert not store.has("party_properties")
