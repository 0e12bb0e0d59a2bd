"""Format and checksum validation of tax numbers. The validation reports require no shuffle."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clerkwork.functions import tax_numbers as tax
from clerkwork.functions.tax_numbers import REPORT_RULES, STANDARD_RULES, RuleSet
from clerkwork.functions.text import format_yes_no
from clerkwork.operators.rows import with_columns_once

NOT_VAT_LIKE = "NOT_VAT_LIKE"
CHECKSUM_FAIL = "VAT_CHECKSUM_FAIL"
NO_CORE_DETAIL = "Missing expected format for country"

POLAND_NAMES = ("POLAND", "POLSKA")
PRIVATE_ID_PREFIX = "P"

_PARTY_KEY = ("party_type", "party_id")


@dataclass(frozen=True)
class NationalReport:
    """Configuration for a single-country report that filters parties by country name."""

    code: str
    country_names: tuple[str, ...]
    status_column: str
    covers_private_persons: bool


NATIONAL_REPORTS = {
    "PL": NationalReport(
        "PL", POLAND_NAMES, "pl_vat_validation", covers_private_persons=False
    ),
    "GB": NationalReport("GB", ("UNITED KINGDOM",), "uk_vat_validation", True),
}


def is_private_person() -> Column:
    return F.col("party_id").startswith(PRIVATE_ID_PREFIX)


def _clean_and_flag_numbers(
    parties: DataFrame, country: Column | None = None
) -> DataFrame:
    rows = with_columns_once(
        parties,
        country_code=tax.country_code("country_db") if country is None else country,
        cleaned=tax.clean_tax_number("association_no"),
    )
    code = F.col("country_code")
    cleaned = F.col("cleaned")
    is_dropped = code.isNotNull() & (
        cleaned.isNull() | tax.has_foreign_prefix(code, cleaned)
    )
    return rows.withColumn("dropped", is_dropped)


def assess_tax_numbers(
    parties: DataFrame, rules: RuleSet = REPORT_RULES, country: Column | None = None
) -> DataFrame:
    """Add tax number normalization and validation columns to every party.

    Adds ``country_code``, ``cleaned``, ``dropped`` (empty after cleaning, or prefixed with another
    country's code), ``normalized`` (with country prefix), ``core`` (the digits to validate) and
    ``passes`` (null if ``core`` is null). ``country`` overrides the party's country code.
    """
    normalized = F.when(
        ~F.col("dropped"), tax.add_country_prefix("country_code", "cleaned", rules)
    )
    rows = with_columns_once(
        _clean_and_flag_numbers(parties, country), normalized=normalized
    )
    rows = with_columns_once(
        rows, core=tax.extract_core_digits("country_code", "normalized", rules)
    )
    rows = rows.withColumn("core_number", F.col("core").try_cast("bigint"))
    return _with_checksum_result(rows, "passes", rules)


def _with_checksum_result(rows: DataFrame, name: str, rules: RuleSet) -> DataFrame:
    """Add column ``name`` with the checksum result for ``core_number``, two countries at a time.

    Combining all checks in one expression generates a method too large for the JVM to JIT-compile,
    which runs several times slower.
    """
    rule_batches = {
        f"{name}_{pair[0]}": tax.select_rules(*pair, rules=rules)
        for pair in batched(rules, 2)
    }
    for batch_col, batch_rules in rule_batches.items():
        rows = with_columns_once(
            rows,
            **{
                batch_col: tax.passes_checksum(
                    "country_code", "core_number", batch_rules
                )
            },
        )
    return rows.withColumn(name, F.coalesce(*rule_batches)).drop(*rule_batches)


def _filter_with_tax_number(parties: DataFrame) -> DataFrame:
    return parties.where("association_no <> ''")


def _defect_code() -> Column:
    return F.when(F.isnull("core"), NOT_VAT_LIKE).when(~F.col("passes"), CHECKSUM_FAIL)


def _unchecked_reason(rules: RuleSet) -> Column:
    return (
        F.when(F.expr("association_no IS NULL OR association_no = ''"), "NO_NUMBER")
        .when(F.isnull("country_code"), "NO_COUNTRY")
        .when(F.isnull("cleaned"), "NOTHING_LEFT")
        .when(F.col("dropped"), "PREFIX_MISMATCH")
        .when(~F.col("country_code").isin(*rules), "OTHER_COUNTRY")
        .when(is_private_person(), "PRIVATE_ID")
    )


def with_findings(parties: DataFrame, rules: RuleSet = REPORT_RULES) -> DataFrame:
    """Assess every party, adding a ``reason`` if it is skipped or a ``finding`` if it is invalid."""
    rows = assess_tax_numbers(parties, rules).withColumn(
        "reason", _unchecked_reason(rules)
    )
    return rows.withColumn("finding", F.when(F.isnull("reason"), _defect_code()))


def report(parties: DataFrame, rules: RuleSet = REPORT_RULES) -> DataFrame:
    """Return the parties whose tax number is malformed or fails its checksum."""
    detail = F.when(F.isnull("core"), NO_CORE_DETAIL)
    in_scope = F.isnotnull("country_db") & tax.country_code("country_db").isin(*rules)
    eligible_parties = _filter_with_tax_number(parties).where(
        in_scope & ~is_private_person()
    )
    findings = with_findings(eligible_parties, rules).where("finding IS NOT NULL")
    return findings.select(
        "party_id",
        "party_name",
        "party_type",
        "country_code",
        F.col("association_no").alias("raw_association_no"),
        F.col("finding").alias("validation_status"),
        detail.otherwise(tax.failure_message("country_code", rules)).alias(
            "validation_detail"
        ),
    )


def unchecked(parties: DataFrame, rules: RuleSet = REPORT_RULES) -> DataFrame:
    """Return the parties excluded from validation, with the reason for each."""
    flagged_parties = _clean_and_flag_numbers(parties).withColumn(
        "reason", _unchecked_reason(rules)
    )
    skipped_parties = flagged_parties.where("reason IS NOT NULL")
    return skipped_parties.select(
        *_PARTY_KEY, "country_code", "association_no", "reason"
    )


def normalize_tax_numbers(parties: DataFrame) -> DataFrame:
    assessed = assess_tax_numbers(_filter_with_tax_number(parties))
    return assessed.select(
        *_PARTY_KEY, "country_code", "cleaned", "dropped", "normalized", "core"
    )


def validate_core_numbers(parties: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the checksum result of each well-formed number from a country in ``rules``."""
    well_formed = assess_tax_numbers(_filter_with_tax_number(parties), rules).where(
        "core IS NOT NULL"
    )
    checksum_ok = format_yes_no(F.col("passes")).alias("checksum_ok")
    return well_formed.select(*_PARTY_KEY, "country_code", "core", checksum_ok)


def build_national_report(parties: DataFrame, country: NationalReport) -> DataFrame:
    """Return one country's invalid tax numbers. Any suffix, such as a branch code, is allowed."""
    parties = _filter_with_tax_number(parties).where(
        F.col("country").isin(*country.country_names)
    )
    if not country.covers_private_persons:
        parties = parties.where(~is_private_person())
    rules = {country.code: replace(REPORT_RULES[country.code], open_ended=True)}
    assessed = assess_tax_numbers(parties, rules, F.lit(country.code)).where(
        "NOT dropped"
    )
    return (
        assessed.withColumn("defect", _defect_code())
        .where("defect IS NOT NULL")
        .selectExpr(
            "party_id",
            "party_name",
            "party_type",
            "country",
            "association_no AS raw_association_no",
            "normalized AS normalized_association_no",
            f"defect AS {country.status_column}",
            "'Y' AS needs_attention",
        )
    )


def summarize_statuses(parties: DataFrame, rules: RuleSet = REPORT_RULES) -> DataFrame:
    """Return the count and share of each validation status per country and party type."""
    code = F.col("country_code")
    has_vat_format = F.col("normalized").rlike("^[A-Z]{2}[A-Z0-9]{2}")
    status = (
        F.when(F.col("dropped"), "DROPPED")
        .when(
            F.col("passes"),
            F.expr("'VAT_' || replace(country_code, 'XI', 'GB') || '_OK'"),
        )
        .when(code.isin(*rules), _defect_code())
        .when(has_vat_format, "FORMAT_ONLY")
        .otherwise(NOT_VAT_LIKE)
    )
    counts = (
        assess_tax_numbers(_filter_with_tax_number(parties), rules)
        .groupBy("country_code", "party_type", status.alias("validation_status"))
        .agg(F.count("*").alias("parties"))
    )
    group_window = Window.partitionBy("country_code", "party_type")
    return counts.withColumn(
        "share", F.col("parties") / F.sum("parties").over(group_window)
    )


def compare_rule_sets(parties: DataFrame) -> DataFrame:
    """Return the numbers whose checksum result differs between the report and standard rules."""
    differing_codes = [
        code for code, rule in REPORT_RULES.items() if rule != STANDARD_RULES[code]
    ]
    standard_rules = tax.select_rules(*differing_codes, rules=STANDARD_RULES)
    assessed = assess_tax_numbers(
        _filter_with_tax_number(parties), tax.select_rules(*differing_codes)
    )
    assessed = _with_checksum_result(assessed, "passes_standard", standard_rules)
    passes = F.col("passes")
    return assessed.where("passes <> passes_standard").select(
        *_PARTY_KEY,
        "country_code",
        "core",
        format_yes_no(passes).alias("report_ok"),
        format_yes_no(~passes).alias("standard_ok"),
    )
