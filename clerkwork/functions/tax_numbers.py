"""Per-country format and checksum validation of tax numbers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from clerkwork.functions import checksums
from clerkwork.functions.text import ColumnOrName, empty_to_null


@dataclass(frozen=True)
class TaxRule:
    """A tax number format: country code, ``length`` checksummed core digits, then ``suffix``."""

    length: int
    check: Callable[[str], str]
    failure: str
    suffix: str = ""
    open_ended: bool = False
    """Whether a number entered with its country code may have characters after the suffix."""
    also_prefixed: str | None = None
    """An additional unprefixed pattern that gets the country code despite having no core."""

    @property
    def bare_pattern(self) -> str:
        patterns = filter(
            None, [f"[0-9]{{{self.length}}}{self.suffix}", self.also_prefixed]
        )
        return f"^(?:{'|'.join(patterns)})$"

    def core_pattern(self, country: str) -> str:
        return f"^{country}([0-9]{{{self.length}}}){self.suffix}{'' if self.open_ended else '$'}"


RuleSet = Mapping[str, TaxRule]

_UK_RULE = TaxRule(
    9,
    checksums.british,
    "UK VAT: checksum fail",
    "(?:[0-9]{3})?",
    also_prefixed="[0-9]{8}",
)

# Formats, checksums and failure messages used by the existing report.
REPORT_RULES: RuleSet = {
    "PL": TaxRule(10, checksums.polish, "PL NIP: checksum fail", open_ended=True),
    "GB": _UK_RULE,
    "XI": _UK_RULE,
    "DE": TaxRule(9, checksums.german, "DE USt-IdNr: checksum fail", open_ended=True),
    "SK": TaxRule(10, checksums.slovak, "SK VAT: not divisible by 11", open_ended=True),
    "IT": TaxRule(
        11, checksums.italian_uncomplemented, "IT VAT: checksum fail", open_ended=True
    ),
    "DK": TaxRule(8, checksums.danish, "DK VAT: checksum fail", open_ended=True),
    "FI": TaxRule(8, checksums.finnish, "FI VAT: checksum fail", open_ended=True),
    "SE": TaxRule(10, checksums.swedish, "SE VAT: Luhn fail", "01"),
    "FR": TaxRule(11, checksums.french, "FR VAT: key mismatch"),
    "NL": TaxRule(9, checksums.dutch, "NL VAT: 11-proef fail", "B[0-9]{2}"),
    "BE": TaxRule(10, checksums.belgian_lenient, "BE VAT: checksum fail"),
}

# The report deviates from the published checksums for IT and BE; these rules follow them.
STANDARD_RULES: RuleSet = {
    **REPORT_RULES,
    "IT": replace(REPORT_RULES["IT"], check=checksums.italian),
    "BE": replace(REPORT_RULES["BE"], check=checksums.belgian),
}

RULE_SETS = {"report": REPORT_RULES, "standard": STANDARD_RULES}


def select_rules(*countries: str, rules: RuleSet = REPORT_RULES) -> RuleSet:
    return {country: rules[country] for country in countries}


def country_code(country: ColumnOrName) -> Column:
    return empty_to_null(F.upper(F.trim(country)))


def clean_tax_number(tax_number: ColumnOrName) -> Column:
    """Keep only ASCII letters and digits and uppercase them; return null if none remain."""
    return empty_to_null(F.upper(F.regexp_replace(tax_number, "[^A-Za-z0-9]+", "")))


def has_foreign_prefix(country: Column, cleaned_number: Column) -> Column:
    return cleaned_number.rlike("^[A-Z]{2}") & (
        F.substring(cleaned_number, 1, 2) != country
    )


def _case_by_country(country_col: str, cases: Mapping[str, str]) -> Column:
    branches = " ".join(f"WHEN '{code}' THEN {sql}" for code, sql in cases.items())
    return F.expr(f"CASE {country_col} {branches} END")


def add_country_prefix(country_col: str, cleaned_col: str, rules: RuleSet) -> Column:
    """Prepend the country code if the cleaned number matches its country's unprefixed format."""
    is_unprefixed = _case_by_country(
        country_col,
        {
            code: f"{cleaned_col} RLIKE '{rule.bare_pattern}'"
            for code, rule in rules.items()
        },
    )
    return F.when(is_unprefixed, F.concat(country_col, cleaned_col)).otherwise(
        F.col(cleaned_col)
    )


def extract_core_digits(country_col: str, prefixed_col: str, rules: RuleSet) -> Column:
    """Return the digits to checksum, or null if the number does not match its country's format."""
    extract_exprs = {
        code: f"regexp_extract({prefixed_col}, '{rule.core_pattern(code)}', 1)"
        for code, rule in rules.items()
    }
    return empty_to_null(_case_by_country(country_col, extract_exprs))


def passes_checksum(country_col: str, core_col: str, rules: RuleSet) -> Column:
    """Validate a BIGINT column of core digits against the country's checksum; null if absent."""
    return _case_by_country(
        country_col, {code: rule.check(core_col) for code, rule in rules.items()}
    )


def failure_message(country_col: str, rules: RuleSet) -> Column:
    return _case_by_country(
        country_col, {code: f"'{rule.failure}'" for code, rule in rules.items()}
    )


def tax_number_match_key(country: Column, cleaned_number: Column) -> Column:
    """Return the number without its country code, for use as a match key.

    The key is null unless it starts with eight digits that are not all the same (a placeholder).
    """
    unprefixed = F.when(
        cleaned_number.startswith(country),
        F.substr(cleaned_number, F.length(country) + 1),
    )
    unprefixed = unprefixed.when(country.isNotNull(), cleaned_number)
    return F.regexp_substr(unprefixed, F.lit(r"^(?!([0-9])\1{7})[0-9]{8}.*"))


def to_registry_tax_id(tax_number: ColumnOrName) -> Column:
    """Normalize a number for company registry lookups: no spaces, hyphens or leading PL."""
    return F.regexp_replace(F.upper(F.translate(tax_number, " -", "")), r"\APL", "")


def is_polish_tax_id(col_name: str) -> Column:
    """Check that the column holds exactly ten digits that pass the Polish checksum."""
    checksum_sql = checksums.polish(f"try_cast({col_name} AS BIGINT)")
    return F.col(col_name).rlike(r"\A[0-9]{10}\z") & F.expr(checksum_sql)
