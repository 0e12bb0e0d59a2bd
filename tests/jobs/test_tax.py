from __future__ import annotations

from clerkwork import Tables
from clerkwork.plans.tax import jobs, validation
from tests.support import assert_rows, physical_plan, make_tables

# Synthetic tax numbers by country: (valid, invalid) under the report's checksum rules.
EXAMPLES = {
    "PL": ("9574890682", "2914177763"),
    "GB": ("681740229", "410710438"),
    "XI": ("804200335", "410710438"),
    "DE": ("480929464", "428637853"),
    "SK": ("4256049644", "6812730919"),
    "IT": ("48341712256", "32404436512"),
    "DK": ("76576165", "32229362"),
    "FI": ("81749872", "92622700"),
    "SE": ("224299547601", "235685052301"),
    "FR": ("88923563280", "75942701253"),
    "NL": ("220430822B01", "355287696B01"),
    "BE": ("7175105737", "9411650823"),
}


def parties(spark, *tax_numbers: tuple[str | None, str], **overrides: str) -> Tables:
    rows = (
        {
            "party_id": f"C{n}",
            "party_type": "CUSTOMER",
            "country_db": code,
            "association_no": raw_number,
        }
        for n, (code, raw_number) in enumerate(tax_numbers)
    )
    return make_tables(spark, party_info=[row | overrides for row in rows])


def test_reports_only_invalid_numbers_per_country_regardless_of_format(spark, store):
    def format_variants(code: str, number: str) -> list[tuple]:
        return [
            (code, number),
            (code, code + number),
            (code, f"{code.lower()} {'-'.join(number)}"),
        ]

    raw_numbers = [
        row
        for code, pair in EXAMPLES.items()
        for n in pair
        for row in format_variants(code, n)
    ]
    jobs.report_tax_numbers(parties(spark, *raw_numbers), store)
    expected_failures = [
        row
        for code, (_, invalid) in EXAMPLES.items()
        for row in format_variants(code, invalid)
    ]
    report = store.read("report").select(
        "country_code", "raw_association_no", "validation_status"
    )
    assert_rows(report, [(*row, "VAT_CHECKSUM_FAIL") for row in expected_failures])


def test_dropped_numbers_go_to_rejects_and_rerun_overwrites_both_tables(spark, store):
    jobs.report_tax_numbers(parties(spark, ("PL", "1"), ("PL", "ZZ1")), store)
    dropped = [("PL", "--/--"), ("PL", "DE480929464"), ("XI", "GB681740229")]
    others = [
        (None, "-"),
        ("PL", "PL9574890682X"),
        ("FR", "FR88923563280X"),
        ("GB", "12345678"),
    ]
    jobs.report_tax_numbers(parties(spark, *dropped, *others), store)
    assert_rows(store.read("rejects").select("country_code", "association_no"), dropped)
    report = store.read("report").select("country_code", "validation_status")
    assert_rows(report, [("FR", "NOT_VAT_LIKE"), ("GB", "NOT_VAT_LIKE")])


def test_standard_rules_accept_well_formed_italian_number(spark, store):
    tables = parties(spark, ("IT", "00743110157"))
    for rule_set, expected_count in {"report": 1, "standard": 0}.items():
        jobs.report_tax_numbers(tables, store, rule_set)
        assert store.read("report").count() == expected_count


def test_gb_report_allows_any_suffix_and_includes_individuals(spark, store):
    tax_numbers = [(None, "GB6817402291234"), (None, "410710438")]
    tables = parties(spark, *tax_numbers, country="UNITED KINGDOM", party_id="P1")
    jobs.report_national_tax_numbers(tables, store, "GB")
    assert_rows(
        store.read("report").select("normalized_association_no"), [("GB410710438",)]
    )


def test_report_plan_is_single_scan_with_column_pruning(spark, small_data):
    plan = physical_plan(validation.report(Tables(spark, small_data)["party_info"]))
    assert "Exchange" not in plan
    assert "comm_methods" not in plan
    assert plan.count("regexp_replace") == 1
