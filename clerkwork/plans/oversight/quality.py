"""Data quality findings from the individual checks, aggregated per supplier and per company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.operators.rows import union_all
from clerkwork.plans.invoices.authorization import is_awaiting_authorization
from clerkwork.plans.orders.drafts import with_recipients
from clerkwork.plans.registry.sync import identities
from clerkwork.plans.tax.validation import POLAND_NAMES, with_findings
from clerkwork.plans.whitelist.checks import UNLISTED
from clerkwork.sources.tables import select_suppliers


def _is_polish() -> Column:
    return F.col("country").isin(*POLAND_NAMES)


def build_supplier_scorecard(
    parties: DataFrame, properties: DataFrame, verdicts: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return one row per supplier, computing all counts in one aggregation before a single join."""
    polish_identities = identities(parties.where(_is_polish()), properties)
    metric_sources = {
        "registry_gaps": select_suppliers(polish_identities).where("has_gap"),
        "unlisted_payments": verdicts.where(F.col("verdict") == UNLISTED),
        "waiting_invoices": invoices.where(is_awaiting_authorization()),
    }
    events = union_all(
        df.selectExpr("supplier_id", f"1 AS {name}")
        for name, df in metric_sources.items()
    )
    counts = events.groupBy("supplier_id").agg(
        *(F.count(name).alias(name) for name in metric_sources)
    )
    return (
        with_recipients(select_suppliers(with_findings(parties)))
        .join(counts, "supplier_id", "left")
        .fillna(dict.fromkeys(metric_sources, 0))
        .selectExpr(
            "supplier_id",
            "finding AS tax_finding",
            "registry_gaps",
            "unlisted_payments",
            "size(recipients) = 0 AS lacks_mail",
            "waiting_invoices",
        )
    )


def summarize_company_quality(parties: DataFrame, properties: DataFrame) -> DataFrame:
    """Count master data findings by company and party type, with company and grand totals."""
    metric_conditions = {
        "identities": F.lit(True),
        "tax_findings": F.isnotnull("finding"),
        "unchecked": F.isnotnull("reason"),
        "polish": _is_polish(),
        "missing_regon": _is_polish() & F.isnull("regon"),
        "missing_krs": _is_polish() & F.isnull("krs"),
    }
    counts = (
        identities(with_findings(parties), properties)
        .groupBy("company", "party_type")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_conditions]
    # Unlike a rollup, this returns the grand total row even when the input is empty.
    return union_all([counts, counts.groupBy("company").agg(*sums), counts.agg(*sums)])
