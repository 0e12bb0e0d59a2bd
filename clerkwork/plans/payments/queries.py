"""Payment queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clerkwork.plans.payments import conversion, items
from clerkwork.plans.rates.quotes import build_rate_history
from clerkwork.sources.tables import Tables


def payment_account_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's normalized tax ID and account, and its whitelist check readiness."""
    tables = Tables(spark, data_dir)
    prepared = items.with_readiness(tables["payment_items"], tables["party_info"])
    return prepared.select("objid", "nip", "account", "readiness")


def payment_tax_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers paid under a tax ID that differs from their master record."""
    tables = Tables(spark, data_dir)
    return items.find_tax_id_mismatches(tables["payment_items"], tables["party_info"])


def payment_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bank accounts that receive payments for multiple tax IDs."""
    return items.find_shared_accounts(Tables(spark, data_dir)["payment_items"])


def payment_account_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many accounts a whitelist check must hash, per day and company."""
    return items.estimate_distinct_accounts(Tables(spark, data_dir)["payment_items"])


def payments_in_pln(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payment to PLN at the latest mid rate as of the payment date."""
    tables = Tables(spark, data_dir)
    history = build_rate_history(tables["rate_tables"])
    converted = conversion.convert_to_home_currency(tables["payment_items"], history)
    return converted.select("objid", "currency", "amount", "rate_date", "amount_pln")
