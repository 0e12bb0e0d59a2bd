"""Invoice queries over a directory of input tables."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from clerkwork.plans.invoices import authorization, delays, jobs, statuses
from clerkwork.plans.runs import run_in_new_store
from clerkwork.sources.tables import Tables

BACKLOG_DATE = date(2025, 11, 1)
MODEL_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)


def _load_invoices_and_statuses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    parsed = statuses.parse_documents(tables["tool_files"])
    return tables["supplier_invoices"], statuses.get_latest_statuses(parsed)


def invoices_awaiting_authorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with an open authorization step, including supplier, amount and recipient."""
    return run_in_new_store(jobs.list_awaiting_invoices, spark, data_dir).read(
        "awaiting"
    )


def invoice_approval_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests to send to the approval service, one per invoice and open authorizer."""
    return run_in_new_store(jobs.request_approvals, spark, data_dir).read("requests")


def invoice_approval_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending invoice's outcome, based on its status in the approval service."""
    return run_in_new_store(jobs.sync_approvals, spark, data_dir).read("outcomes")


def invoice_status_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approval service's latest status document for each invoice."""
    return run_in_new_store(jobs.load_statuses, spark, data_dir).read("statuses")


def invoice_status_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice mismatches between the ERP and the approval service."""
    return authorization.find_status_mismatches(
        *_load_invoices_and_statuses(spark, data_dir)
    )


def invoice_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authorizer's pending invoice count and total amount by age band."""
    return authorization.backlog(
        Tables(spark, data_dir)["supplier_invoices"], BACKLOG_DATE
    )


def invoice_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile approval delay for each company."""
    return delays.compute_delay_quantiles(
        delays.with_delays(*_load_invoices_and_statuses(spark, data_dir))
    )


def invoice_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual approval delays for requests held out from training."""
    store = run_in_new_store(jobs.model_delays, spark, data_dir, cutoff=MODEL_CUTOFF)
    return store.read("predictions").select("objid", "actual_hours", "predicted_hours")
