"""Parse the registry's XML responses: one search per tax ID, followed by up to six full reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.functions.text import blank_to_null, trim_whitespace
from clerkwork.functions.xml_records import parse_xml_record
from clerkwork.operators.rows import with_columns_once, first_per_key, last_per_key

RESULT_COLUMNS = (
    "nip",
    "status",
    "regon",
    "krs",
    "firm_name",
    "error_message",
    "checked_at",
)

# Registry XML element names. In reports, they are prefixed with the company's legal form.
RECORD_TAG = "dane"
LEGAL_FORMS = ("praw", "fiz", "lp")
FIELD_TAGS = {
    "regon": ["Regon", "Regon9zn", "Regon14zn"],
    "search_krs": ["Krs"],
    "search_name": ["Nazwa"],
    "report_krs": ["Krs", *(f"{form}_krs" for form in LEGAL_FORMS)],
    "report_name": ["Nazwa", *(f"{form}_nazwa" for form in LEGAL_FORMS)],
    "register": [f"{form}_rodzajRejestruEwidencji_Nazwa" for form in LEGAL_FORMS],
    "number_in_register": [f"{form}_numerWRejestrzeEwidencji" for form in LEGAL_FORMS],
}
# If the register name contains this substring, the registration number is a KRS number.
COURT_REGISTER = "REJESTR PRZEDSIĘBIORC"


def parse_calls(calls: DataFrame) -> DataFrame:
    """Parse well-formed responses into ``xml``, leaving unparseable ones in ``body``."""
    response = F.when(F.isnull("fault"), trim_whitespace("body"))
    parsed_calls = with_columns_once(
        calls, xml=parse_xml_record(response, RECORD_TAG, FIELD_TAGS)
    )
    return parsed_calls.withColumn("body", F.when(F.isnull("xml"), response))


def _get_xml_field(name: str) -> Column:
    return blank_to_null(f"xml.{name}")


def unreadable_replies(parsed_calls: DataFrame) -> DataFrame:
    """Return the distinct responses whose body is non-empty but is not valid XML."""
    return parsed_calls.where("body <> ''").drop("xml").distinct()


def searches(parsed_calls: DataFrame) -> DataFrame:
    """Extract the result of each search call. Calls are not deduplicated."""
    error_message = (
        F.when(F.isnotnull("fault"), F.col("fault"))
        .when(F.col("body").contains("<"), "Malformed XML")
        .when(F.col("body") != "", F.col("body"))
    )
    status = (
        F.when(F.expr("fault IS NOT NULL OR contains(body, '<')"), "ERROR")
        .when(F.expr("regon IS NOT NULL OR firm_name IS NOT NULL"), "FOUND")
        .otherwise("NOT_FOUND")
    )
    fields = {"regon": "regon", "krs": "search_krs", "firm_name": "search_name"}
    has_record = F.col("xml.has_record")
    return (
        parsed_calls.where("report_ord = 0")
        .withColumns(
            {
                column: F.when(has_record, _get_xml_field(name))
                for column, name in fields.items()
            }
        )
        .withColumns(
            {
                "status": status,
                "error_message": error_message,
                "checked_at": F.col("called_at"),
            }
        )
        .select("call_id", "lookup_id", *RESULT_COLUMNS)
    )


def reports(parsed_calls: DataFrame) -> DataFrame:
    """Extract the name and KRS number from well-formed full reports. Calls are not deduplicated."""
    in_court_register = F.upper("xml.register").contains(COURT_REGISTER)
    krs = F.coalesce(
        F.when(in_court_register, _get_xml_field("number_in_register")),
        _get_xml_field("report_krs"),
    )
    return parsed_calls.where("report_ord > 0 AND xml IS NOT NULL").select(
        "call_id",
        "lookup_id",
        "report_ord",
        _get_xml_field("report_name").alias("firm_name"),
        krs.alias("krs"),
    )


def get_latest_searches(searches_df: DataFrame) -> DataFrame:
    return last_per_key(searches_df, ["nip"], ["checked_at", "call_id"])


def get_preferred_reports(reports_df: DataFrame) -> DataFrame:
    """Return each lookup's first parseable report, even if empty, since the sync stops there."""
    return first_per_key(reports_df, ["lookup_id"], ["report_ord", "call_id"])


def needs_report() -> Column:
    return F.expr("status = 'FOUND' AND regon IS NOT NULL")


def enrich_searches(
    latest_searches: DataFrame, preferred_reports: DataFrame
) -> DataFrame:
    """Fill in each search's missing name or KRS number from the report for the same lookup."""
    report_fields = preferred_reports.select(
        "lookup_id", F.struct("krs", "firm_name").alias("report")
    )
    report = F.when(needs_report(), F.col("report"))
    filled_cols = {
        name: F.coalesce(name, report[name]) for name in ("krs", "firm_name")
    }
    return (
        latest_searches.join(report_fields, "lookup_id", "left")
        .withColumns(filled_cols)
        .select(*RESULT_COLUMNS)
    )


def build_lookup_results(parsed_calls: DataFrame) -> DataFrame:
    """Build one result per tax ID from its latest search."""
    return enrich_searches(
        get_latest_searches(searches(parsed_calls)),
        get_preferred_reports(reports(parsed_calls)),
    )
