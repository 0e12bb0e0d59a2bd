"""Queries that backfill a streaming job from stored tables and return its final output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clerkwork.plans.whitelist.index import get_shared_index
from clerkwork.plans.whitelist.jobs import build_index
from clerkwork.sinks.store import Store
from clerkwork.sources.tables import Tables
from clerkwork.streaming import alerts, invoices, payments, registry, sensors
from clerkwork.streaming.feeds import backfill


def sensor_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that open an alert when all readings are processed in arrival order."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    start_stream = partial(alerts.stream_alerts, tables, store)
    backfill(tables["sensor_readings"], "received_at", start_stream)
    reports = store.read("fault_reports")
    return reports.select("reading_id", "device_key", "polled_at", "reading_value")


def reading_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored, quarantined and late readings per device and day."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    backfill(
        tables["sensor_readings"], "received_at", partial(sensors.stream_ingest, store)
    )
    return sensors.read_ingest_counts(store)


def sensor_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate polls, failures, abnormal readings and values per device and hour."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    start_stream = partial(sensors.stream_hourly, tables, store)
    backfill(tables["sensor_readings"], "received_at", start_stream)
    return sensors.read_hourly_metrics(store)


def invoice_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status and valid document count for each invoice."""
    store = Store.scratch(spark)
    lines = Tables(spark, data_dir)["tool_files"].where("file_kind = 'invoice_status'")
    backfill(lines, "line_id", partial(invoices.stream_statuses, store))
    return store.read("statuses")


def registry_results_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current registry result for each tax id."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    backfill(
        tables["registry_calls"], "called_at", partial(registry.stream_results, store)
    )
    return store.read("results")


def whitelist_check_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitelist verdict for each payment to a Polish supplier."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    build_index(tables, index_store := get_shared_index(tables))
    start_stream = partial(
        payments.stream_checks, tables, store, index_store=index_store
    )
    backfill(tables["payment_items"], "check_date", start_stream)
    return store.read("results").select("objid", "check_date", "verdict", "used_hash")
