"""Lookup of each order's print job and PDF in the print archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.text import integer
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.scratch import materialize
from clerkwork.sources.tables import select_erp_table

_PRINT_KEY = ["install_id", "result_key"]


def _extract_archive_rows(
    erp_rows: DataFrame, source_table: str, **fields: str
) -> DataFrame:
    df = select_erp_table(erp_rows, source_table, result_key="RESULT_KEY", **fields)
    df = df.withColumn("result_key", integer("result_key", "bigint"))
    return df.where("result_key IS NOT NULL")


def with_prints(orders: DataFrame, erp_rows: DataFrame) -> DataFrame:
    """Add ``print_count``, ``print_job_id`` and ``pdf_base64``, joining on the order's run tag.

    The PDF is selected by its ``objid`` and fetched in the last join, which keeps the large
    payloads out of the earlier shuffles.
    """
    parameters = _extract_archive_rows(
        erp_rows, "archive_parameter", name="PARAMETER_NAME", tag="PARAMETER_VALUE"
    )
    prints = (
        parameters.where("name = 'RUN_TAG'")
        .selectExpr(*_PRINT_KEY, "tag AS run_tag")
        .distinct()
    )
    print_jobs = (
        _extract_archive_rows(erp_rows, "print_job_contents", job="PRINT_JOB_ID")
        .groupBy(*_PRINT_KEY)
        .agg(F.min(integer("job", "bigint")).alias("job"))
    )
    pdfs = _extract_archive_rows(erp_rows, "pdf_archive", pdf_base64="PDF").where(
        "pdf_base64 IS NOT NULL"
    )
    first_pdfs = pdfs.groupBy(*_PRINT_KEY).agg(
        F.min(F.struct(*_PRINT_KEY, "objid")).alias("pdf")
    )
    prints_by_tag = (
        prints.join(print_jobs, _PRINT_KEY, "left")
        .join(first_pdfs, _PRINT_KEY, "left")
        .groupBy("run_tag")
        .agg(
            F.count("*").alias("print_count"),
            F.min("job").alias("print_job_id"),
            F.min("pdf")["objid"].alias("pdf_objid"),
        )
    )
    pdf_payloads = pdfs.selectExpr("objid AS pdf_objid", "pdf_base64")
    enriched = materialize(
        lookup_join(orders, prints_by_tag, ["run_tag"], "left", spread_by=["order_no"])
    )
    enriched = lookup_join(
        enriched, pdf_payloads, ["pdf_objid"], "left", spread_by=["order_no"]
    )
    return enriched.fillna({"print_count": 0}).drop("pdf_objid")
