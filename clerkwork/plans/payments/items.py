"""Normalize and check the tax IDs and bank accounts on payment items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.accounts import parse_account_number
from clerkwork.functions.text import digits
from clerkwork.operators.joins import lookup_join
from clerkwork.operators.rows import with_columns_once
from clerkwork.sources.tables import select_suppliers

WHITELIST_COUNTRY = "POLAND"
# 2^14 registers per sketch give a standard error of 0.8%.
SKETCH_PRECISION = 14


def with_normalized_numbers(items: DataFrame) -> DataFrame:
    """Replace the raw tax ID and account with normalized ``nip`` and ``account``; null if invalid."""
    normalized = with_columns_once(
        items, nip=digits("tax_id_number"), account=parse_account_number("address_id")
    )
    return normalized.drop("tax_id_number", "address_id")


def with_readiness(items: DataFrame, parties: DataFrame) -> DataFrame:
    """Normalize numbers and add ``readiness``: READY for the whitelist check, or a skip reason."""
    suppliers = select_suppliers(parties).select(
        "supplier_id", F.col("country").eqNullSafe(WHITELIST_COUNTRY).alias("in_scope")
    )
    readiness = (
        F.when(F.isnull("in_scope"), "UNKNOWN_SUPPLIER")
        .when(~F.col("in_scope"), "NOT_POLISH")
        .when(F.isnull("nip"), "NO_TAX_ID")
        .when(F.isnull("account"), "NO_ACCOUNT")
        .otherwise("READY")
    )
    joined = lookup_join(items, suppliers, ["supplier_id"], "left", spread_by=["objid"])
    return (
        with_normalized_numbers(joined)
        .withColumn("readiness", readiness)
        .drop("in_scope")
    )


def find_tax_id_mismatches(items: DataFrame, parties: DataFrame) -> DataFrame:
    """Return tax IDs on payments that differ from the supplier's master record."""
    paid_tax_ids = items.groupBy(
        "supplier_id", digits("tax_id_number").alias("paid_tax_id")
    ).agg(
        F.count("*").alias("item_count"),
        F.min("check_date").alias("first_date"),
        F.max("check_date").alias("last_date"),
    )
    master_tax_ids = select_suppliers(parties).select(
        "supplier_id", digits("association_no").alias("master_tax_id")
    )
    return (
        paid_tax_ids.join(master_tax_ids, "supplier_id")
        .where("paid_tax_id <> master_tax_id")
        .select(
            "supplier_id",
            "paid_tax_id",
            "master_tax_id",
            "item_count",
            "first_date",
            "last_date",
        )
    )


def find_shared_accounts(items: DataFrame) -> DataFrame:
    """Return accounts paid under multiple tax IDs, which may indicate factoring, a typo or fraud."""
    return (
        with_normalized_numbers(items)
        .where("nip IS NOT NULL AND account IS NOT NULL")
        .groupBy("account", "nip")
        .agg(F.count("*").alias("items"), F.max("check_date").alias("last_date"))
        .groupBy("account")
        .agg(
            F.count("*").alias("tax_ids"),
            F.sum("items").alias("item_count"),
            F.max("last_date").alias("last_date"),
        )
        .where("tax_ids > 1")
    )


def estimate_distinct_accounts(items: DataFrame) -> DataFrame:
    """Count items and estimate distinct tax ID/account pairs per day and company, and per day.

    Daily totals merge the per-company HLL sketches, so items are scanned once and never shuffled.
    """
    sketches = (
        with_normalized_numbers(items)
        .where("nip IS NOT NULL AND account IS NOT NULL")
        .groupBy("check_date", "company")
        .agg(
            F.count("*").alias("items"),
            F.hll_sketch_agg(F.concat("nip", "account"), SKETCH_PRECISION).alias(
                "pairs"
            ),
        )
    )
    grouping_sets = [["check_date", "company"], ["check_date"]]
    return sketches.groupingSets(grouping_sets, "check_date", "company").agg(
        F.sum("items").alias("item_count"),
        F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("pair_estimate"),
    )
