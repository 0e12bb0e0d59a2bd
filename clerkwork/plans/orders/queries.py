"""Purchase order queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clerkwork.plans.orders import drafts, jobs, prints
from clerkwork.plans.runs import run_in_new_store
from clerkwork.sources.tables import Tables


def supplier_mail_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email addresses that receive each supplier's orders."""
    return drafts.build_mailing_lists(Tables(spark, data_dir)["party_info"])


def order_print_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's print count, first print job and archived PDF."""
    tables = Tables(spark, data_dir)
    orders = prints.with_prints(tables["purchase_orders"], tables["erp_rows"])
    return orders.select("order_no", "print_count", "print_job_id", "pdf_base64")


def order_mail_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a localized email draft for each confirmed or released order that has a PDF."""
    return run_in_new_store(jobs.draft_order_mails, spark, data_dir).read("outbox")


def order_mail_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsent MIME message for each draft whose PDF can be decoded."""
    messages = run_in_new_store(jobs.write_order_mails, spark, data_dir).read(
        "messages"
    )
    return messages.where("NOT problem <=> 'BAD_PDF'").drop("problem")
