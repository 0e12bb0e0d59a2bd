"""Query plan tests for scans, shuffle volume and skew handling. All rows are synthetic."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from clerkwork import Store, Tables
from clerkwork.operators import propagation
from clerkwork.operators.scratch import materialize
from clerkwork.plans.admin import artifacts
from clerkwork.plans.invoices.authorization import awaiting_list
from clerkwork.plans.invoices.delays import DelayModel
from clerkwork.plans.parties.duplicates import find_name_matches
from clerkwork.plans.registry.jobs import filter_calls_by_nip
from clerkwork.plans.sensors.jobs import (
    queue_fault_reports,
    watch_day_by_day,
    watch_sensors,
)
from clerkwork.plans.tax import validation
from clerkwork.plans.tax.repair import suggest_repairs
from clerkwork.plans.whitelist import checks
from clerkwork.sources.erp import conform_to_schema
from clerkwork.sources.tables import filter_by_keys
from clerkwork.streaming.alerts import stream_alerts
from clerkwork.streaming.feeds import Feed
from clerkwork.streaming.registry import stream_results
from tests.plants import polls, rules
from tests.support import physical_plan, measure_task_rows


def test_tax_report_pushes_down_filters(spark, small_data):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "999")
    plan = physical_plan(validation.report(Tables(session, small_data)["party_info"]))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(association_no\).*StringStartsWith", plan
    )


def test_key_filter_is_pushed_down_and_safe_from_sql_injection(spark, small_data):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "999")
    requests = Tables(session, small_data)["registry_calls"]
    plan = physical_plan(filter_calls_by_nip(requests, "5252248481"))
    assert re.search(r"PushedFilters: .*EqualTo\(nip,5252248481\)", plan)
    assert "Filter (" not in physical_plan(filter_calls_by_nip(requests, None))
    assert filter_by_keys(requests, nip=None, call_id=None).count() == requests.count()
    # Synthetic SQL injection attempt.
    assert filter_by_keys(requests, nip="' OR '{rows}' <> '").isEmpty()


def test_artifact_export_builds_catalog_once(spark, small_data):
    erp_rows = Tables(spark, small_data)["erp_rows"]
    plan = physical_plan(
        artifacts.build_export_lines(erp_rows, materialize(artifacts.origins(erp_rows)))
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*attr#", plan)) == 4


def test_hashing_partition_count_scales_with_workload(spark):
    day = F.lit(date(2025, 10, 25))
    days = spark.range(1).select(day.alias("list_date"), F.lit(5000).alias("rounds"))
    items = spark.range(2_000_000).selectExpr("string(id) AS nip", "'1' AS account")
    hashed = checks.with_probe_hash(
        items.withColumn("check_date", day), days, "account"
    )
    assert ", 200), REPARTITION_BY_NUM" in physical_plan(hashed)


def test_skewed_invoice_id_fan_out_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    invoices = session.range(2000).selectExpr(
        "string(id) AS objid",
        "greatest(id, 99) AS invoice_id",
        "'AWAITAUTH' AS message_id",
        "array(struct('ANN', 'Unacknowledged')) AS auth_steps",
    )
    pending = awaiting_list(
        conform_to_schema(invoices, "supplier_invoices"),
        conform_to_schema(invoices, "party_info"),
    )
    partition_ids = pending.select(F.spark_partition_id().alias("task"))
    partition_sizes = [
        row["count"] for row in partition_ids.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 100**3 + 1900 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )


def test_skewed_invalid_tax_number_is_salted(strained_spark):
    tax_number_expr = "if(id = 0, '5252248481', '5252248480') AS association_no"
    parties = strained_spark.range(300).selectExpr(
        "id AS party_id", "'PL' AS country_db", tax_number_expr
    )
    repairs = suggest_repairs(conform_to_schema(parties, "party_info"))
    assert "_shard" in physical_plan(repairs) and repairs.count() == 299


def test_skewed_party_name_is_salted_on_both_join_sides(spark):
    columns = ["id AS party_id", "'PL' AS country_db", "'Acme' AS party_name"]
    parties = spark.range(300).selectExpr(*columns)
    matches = find_name_matches(
        conform_to_schema(parties, "party_info").fillna({"party_type": "CUSTOMER"})
    )
    plan = physical_plan(matches)
    assert all(re.search(rf"{side}_id#\w+, _shard", plan) for side in ("left", "right"))
    assert matches.count() == 300 * 299 // 2


def test_invoices_without_recipient_are_salted(strained_spark):
    columns = [
        "id AS objid",
        "'' AS recipient",
        "1D AS actual_hours",
        "1D AS log_amount",
    ]
    examples = materialize(strained_spark.range(300).selectExpr(*columns))
    assert "_shard" in physical_plan(DelayModel.fit(examples).predict(examples))


def test_label_propagation_salts_high_degree_nodes(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        propagation,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    labels = spark.range(5).selectExpr("0L AS node", "id AS label")
    edges = spark.range(1, 600).selectExpr("0L AS source", "id AS target")
    assert propagation.propagate_labels(labels, edges).count() == 5 * 599
    assert any("_shard" in plan for plan in plans)


def calls(spark, first: int, last: int, _devices: int):
    id_exprs = [
        f"id AS {name}" for name in ("call_id", "lookup_id", "nip", "called_at")
    ]
    df = spark.range(first, last).selectExpr(
        *id_exprs, "0 AS report_ord", "'lost' AS fault"
    )
    return conform_to_schema(df, "registry_calls")


JOBS = {
    "watcher": (polls, 5000, lambda tables, store, _feed: watch_sensors(tables, store)),
    "daily": (
        polls,
        5000,
        lambda tables, store, _feed: watch_day_by_day(tables, store),
    ),
    "alerts": (polls, 5000, lambda *args: stream_alerts(*args).awaitTermination()),
    "registry": (
        calls,
        1,
        lambda _tables, *args: stream_results(*args).awaitTermination(),
    ),
}


@pytest.mark.parametrize(("arrivals", "devices", "job"), JOBS.values(), ids=JOBS)
def test_small_batch_does_not_shuffle_historical_data(
    spark, tmp_path, arrivals, devices, job
):
    input_path = f"{tmp_path}/sensor_readings.parquet"
    tables = Tables(spark, str(tmp_path), tool_files=rules(spark, devices))
    job_args = tables, Store(spark, f"{tmp_path}/store"), Feed(input_path)
    for start, end in [(0, 5000), (5000, 10_000), (10_000, 10_005)]:
        arrivals(spark, start, end, devices).write.mode("append").parquet(input_path)
        shuffled_rows = measure_task_rows(
            spark, lambda: job(*job_args), tmp_path
        ).shuffled
        assert (shuffled_rows < 500) == (end - start == 5)


def test_incremental_run_avoids_state_rewrite_and_queues_only_new_reports(
    spark, store, tmp_path
):
    tables = Tables(spark, str(tmp_path), tool_files=rules(spark, 2000))
    for start, end in [(0, 9995), (9995, 10_000)]:
        new_readings = polls(spark, start, end, devices=2000)
        new_readings.write.mode("append").parquet(f"{tmp_path}/sensor_readings.parquet")
        watch_metrics = measure_task_rows(
            spark, lambda: watch_sensors(tables, store), tmp_path
        )
        queue_metrics = measure_task_rows(
            spark, lambda: queue_fault_reports(store), tmp_path
        )
    assert watch_metrics.written < 50 and queue_metrics == (5, 0, 5)
    assert (
        store.read("outbox").distinct().count() == store.read("outbox").count() == 2000
    )
