"""Cross-domain queries over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clerkwork.plans.oversight import jobs, quality
from clerkwork.plans.runs import run_in_new_store
from clerkwork.plans.whitelist.index import get_shared_index
from clerkwork.sources.tables import Tables

RUN_DATE = date(2025, 10, 27)


def supplier_compliance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's tax number, registry, bank account, email and invoice findings."""
    index_store = get_shared_index(Tables(spark, data_dir))
    return run_in_new_store(
        jobs.score_suppliers, spark, data_dir, index_store=index_store
    ).read("scorecard")


def company_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master data quality metrics per company and party type, with subtotals."""
    tables = Tables(spark, data_dir)
    return quality.summarize_company_quality(
        tables["party_info"], tables["party_properties"]
    )


def nightly_checks_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all daily jobs and return the run ledger."""
    return run_in_new_store(jobs.run_night, spark, data_dir, run_date=RUN_DATE).read(
        "ledger"
    )
