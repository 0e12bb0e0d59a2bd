"""Invoices awaiting authorization and their reconciliation with the approval service."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.times import to_utc_date
from clerkwork.operators.joins import lookup_join, many_to_many_join
from clerkwork.sources.tables import select_suppliers

# ERP states for a pending posting header, and for open and closed authorization steps.
AWAITING_AUTH = "AWAITAUTH"
OPEN_STEP = "Unacknowledged"
AUTHORIZED_STEP = "Acknowledged"

REQUEST_KEY = ["objid", "issuer"]
COPIES_PER_BUNDLE = 64


def _is_header_awaiting_auth() -> Column:
    return F.col("message_id") == AWAITING_AUTH


def _open_steps() -> Column:
    return F.filter("auth_steps", lambda step: step["objstate"] == OPEN_STEP)


def _open_authorizers() -> Column:
    return F.explode(F.array_distinct(F.array_compact(_open_steps()["authorizer"])))


def is_awaiting_authorization() -> Column:
    """Return whether an invoice's own header is pending and it has an open step; never null."""
    has_open_step = F.array_contains("auth_steps.objstate", OPEN_STEP)
    return F.coalesce(_is_header_awaiting_auth() & has_open_step, F.lit(False))


def _with_supplier_name(
    rows: DataFrame, parties: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Add the supplier name to ``rows``, which must be derived from ``invoices``."""
    supplier_names = select_suppliers(parties).selectExpr(
        "supplier_id", "party_name AS provider_name"
    )
    salt_columns = ["invoice_id"]
    return lookup_join(
        rows,
        supplier_names,
        ["supplier_id"],
        "left",
        spread_by=salt_columns,
        outline=invoices,
    )


def awaiting_list(invoices: DataFrame, parties: DataFrame) -> DataFrame:
    """Return one row per open step, pending header and invoice that share an ``invoice_id``.

    The existing report does not join on company, so an id used by several companies fans out.
    Steps and headers are counted rather than joined. Rows are sorted by descending id in small
    batches of copies, which distributes a skewed id across tasks before it is fully exploded.
    """
    step_counts = (
        invoices.where(F.array_contains("auth_steps.objstate", OPEN_STEP))
        .groupBy("invoice_id", "supplier_id")
        .agg(F.sum(F.size(_open_steps())).alias("steps"))
    )
    header_counts = (
        invoices.where(_is_header_awaiting_auth())
        .groupBy("invoice_id")
        .agg(F.count("*").alias("heads"))
    )
    pending = _with_supplier_name(
        step_counts.join(header_counts, "invoice_id"), parties, invoices
    )
    detail_columns = ["invoice_no", "objid", "gross_dom_amount", "invoice_recipient"]
    return (
        many_to_many_join(
            pending, invoices.select("invoice_id", *detail_columns), ["invoice_id"]
        )
        .withColumn(
            "left", F.expr(f"explode(sequence(steps * heads, 1, -{COPIES_PER_BUNDLE}))")
        )
        .orderBy(F.desc("invoice_id"), "objid", "supplier_id", "left")
        .withColumn(
            "copy", F.expr(f"explode(sequence(1, least(`left`, {COPIES_PER_BUNDLE})))")
        )
        .select("invoice_id", "provider_name", *detail_columns)
    )


def build_approval_requests(
    invoices: DataFrame, parties: DataFrame, documents: DataFrame
) -> DataFrame:
    """Build one request per open authorizer for each pending invoice with no status document."""
    requests = (
        invoices.where(_is_header_awaiting_auth())
        .withColumn("issuer", _open_authorizers())
        .join(documents.select("objid").distinct(), "objid", "anti")
        .transform(_with_supplier_name, parties, invoices)
        .selectExpr(
            *REQUEST_KEY,
            "provider_name",
            "invoice_no AS invoice_number",
            "string(gross_dom_amount) AS amount",
        )
    )
    body = F.to_json(F.struct(*requests.columns), {"ignoreNullFields": "false"})
    return requests.withColumn("request_body", body)


def determine_approval_outcomes(invoices: DataFrame, statuses: DataFrame) -> DataFrame:
    """Classify each pending invoice as AUTHORIZE, WAIT or NOT_SENT (still needs a request)."""
    is_accepted = F.col("status") == "accepted"
    outcome = (
        F.when(is_accepted, "AUTHORIZE")
        .when(F.isnull("status"), "NOT_SENT")
        .otherwise("WAIT")
    )
    return (
        invoices.where(is_awaiting_authorization())
        .select(
            "objid", "company", "invoice_id", F.size(_open_steps()).alias("open_steps")
        )
        .join(statuses, "objid", "left")
        .select(
            "objid",
            "company",
            "invoice_id",
            "open_steps",
            outcome.alias("outcome"),
            F.when(is_accepted, F.col("accepted_at")).alias("accepted_at"),
        )
    )


def authorize_invoices(invoices: DataFrame, authorized: DataFrame) -> DataFrame:
    """Return all invoices, closing the open steps of those whose ``objid`` is in ``authorized``."""

    def close_step(step: Column) -> Column:
        should_close = F.col("_authorized") & (step["objstate"] == OPEN_STEP)
        return F.when(
            should_close, step.withField("objstate", F.lit(AUTHORIZED_STEP))
        ).otherwise(step)

    flagged = invoices.join(
        authorized.selectExpr("objid", "true AS _authorized"), "objid", "left"
    )
    return flagged.withColumn("auth_steps", F.transform("auth_steps", close_step)).drop(
        "_authorized"
    )


def find_status_mismatches(invoices: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return one row per invoice and type of mismatch between the ERP and the approval service."""
    erp_df = invoices.select(
        "objid",
        F.col("gross_dom_amount").alias("erp_amount"),
        is_awaiting_authorization().alias("waits"),
    )
    service_df = statuses.selectExpr("objid", "status", "amount AS service_amount")
    conditions = {
        "UNKNOWN_INVOICE": "waits IS NULL",
        "NEVER_SENT": "waits AND status IS NULL",
        "NOT_AUTHORIZED_YET": "waits AND status = 'accepted'",
        "STALE_REQUEST": "NOT waits AND status = 'pending'",
        "AMOUNT_DIFFERS": "erp_amount <> service_amount",
    }
    findings = F.array(
        *(F.when(F.expr(sql), finding) for finding, sql in conditions.items())
    )
    return (
        erp_df.join(service_df, "objid", "full")
        .select(
            "objid",
            F.explode(findings).alias("finding"),
            "erp_amount",
            "service_amount",
        )
        .where("finding IS NOT NULL")
    )


def backlog(invoices: DataFrame, as_of: date) -> DataFrame:
    """Aggregate pending invoice counts and amounts by company, authorizer and age band (days)."""
    age_days = F.datediff(F.lit(as_of), to_utc_date("arrived_at"))
    age_band = (
        F.when(age_days <= 7, "0-7").when(age_days <= 30, "8-30").otherwise("over 30")
    )
    return (
        invoices.where(_is_header_awaiting_auth())
        .withColumn("authorizer", _open_authorizers())
        .groupBy("company", "authorizer", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("invoices"),
            F.coalesce(F.sum("gross_dom_amount"), F.lit(0)).alias("total_amount"),
            F.min("arrived_at").alias("oldest_at"),
        )
    )
