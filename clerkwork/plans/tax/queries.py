"""Tax number queries that run against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clerkwork.functions.tax_numbers import select_rules
from clerkwork.plans.runs import run_in_new_store
from clerkwork.plans.tax import jobs, repair, validation
from clerkwork.sources.tables import Tables


def _load_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["party_info"]


def tax_number_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers and suppliers whose tax number is malformed or fails its country's checksum."""
    return run_in_new_store(jobs.report_tax_numbers, spark, data_dir).read("report")


def tax_number_report_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax number report using the standard published checksums for Italy and Belgium."""
    return run_in_new_store(
        jobs.report_tax_numbers, spark, data_dir, rule_set="standard"
    ).read("report")


def pl_tax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Polish companies with an invalid tax number."""
    return run_in_new_store(
        jobs.report_national_tax_numbers, spark, data_dir, country="PL"
    ).read("report")


def uk_tax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return UK parties with an invalid VAT number, allowing for a trailing branch code."""
    return run_in_new_store(
        jobs.report_national_tax_numbers, spark, data_dir, country="GB"
    ).read("report")


def tax_number_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and prefix each tax number, and extract the core digits used for validation."""
    return validation.normalize_tax_numbers(_load_parties(spark, data_dir))


def tax_check_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation results for weighted-sum checksums."""
    rules = select_rules("PL", "GB", "XI", "DK", "FI", "NL")
    return validation.validate_core_numbers(_load_parties(spark, data_dir), rules)


def tax_check_modulus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation results for checksums that apply a modulus to the whole number."""
    return validation.validate_core_numbers(
        _load_parties(spark, data_dir), select_rules("SK", "FR", "BE")
    )


def tax_check_doubling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation results for digit-doubling checksums."""
    return validation.validate_core_numbers(
        _load_parties(spark, data_dir), select_rules("DE", "IT", "SE")
    )


def tax_number_unchecked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parties that the tax number report does not validate, with the reason."""
    return validation.unchecked(_load_parties(spark, data_dir))


def tax_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute party counts and shares by country, party type and validation status."""
    return validation.summarize_statuses(_load_parties(spark, data_dir))


def tax_rule_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation results that would change under the standard rule set."""
    return validation.compare_rule_sets(_load_parties(spark, data_dir))


def tax_number_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest existing valid Polish tax numbers as likely corrections for invalid ones."""
    return repair.suggest_repairs(_load_parties(spark, data_dir))
