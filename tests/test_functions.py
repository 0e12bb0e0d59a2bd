"""Tests for row-level column functions, with manually computed expected results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from clerkwork.functions import accounts, descriptions, documents, mail, text, times
from clerkwork.functions.attributes import attribute, encode_attributes
from tests.support import utc


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column ``x`` maps each key to its value."""

    def assert_expression(expression, cases: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame(list(enumerate(cases)), f"n int, x {data_type}")
        actual = [row[1] for row in sorted(df.select("n", expression).collect())]
        assert dict(zip(cases, actual)) == cases

    return assert_expression


def test_numbers_are_parsed_strictly(check):
    check(
        text.integer("x"), {"07": 7, "-1": -1, "1.0": None, "1\n": None, "9" * 10: None}
    )
    check(
        text.parse_finite_double("x"),
        {"7.": 7, "-.5e1": -5, "1d": None, "NaN": None, "1e999": None},
    )
    check(text.digits("x"), {"PL 12-3٤": "123", "none": None})


def test_numbers_are_formatted_as_plain_decimals(check):
    cases = {99.0: "99", 6.5: "6.5", 1e7: "10000000", 1.25e-7: "0.000000125", -0.0: "0"}
    check(text.format_plain_decimal(F.col("x")), cases, "double")


def test_strict_json_parsing_rejects_malformed_documents(check):
    # The truncated documents and those with trailing content are synthetic.
    valid = '{"head": {"n": "1"}, "items": ["a", null, "}"], "n": 1.5}'
    malformed = [valid[:end] for end in range(len(valid))]
    malformed += [valid + "}", valid + valid, f"[{valid}]", "{'n': 1}", "null", None]
    malformed += [
        valid + suffix for suffix in (',"x":1', ',"whole":true}', "]", f",{valid}")
    ]
    parsed = documents.parse_json_strict("x", "struct<items: array<string>, n: string>")
    check(
        parsed.isNotNull(),
        dict.fromkeys(malformed, False) | {f" {valid}\n": True, "{}": True},
    )
    check(parsed["n"], {'{"items": 3, "n": "kept"}': "kept"})


def test_split_csv_line_handles_quotes(check):
    cases = {
        ' a , "b, c" ,': ["a", "b, c", ""],
        '"say ""hi""","",""""': ['say "hi"', "", '"'],
        'x"y,z"w,"open, end': ["xy,zw", "open, end"],
    }
    check(documents.split_csv_line("x"), cases)


def test_attribute_encoding_round_trips(spark):
    df = spark.createDataFrame(
        [("a;b\n", None, "c")], "one string, none string, last string"
    )
    fields = {"CONFIG_ID": "one", "EMPTY": "none", "CF$_ID": "last"}
    encoded = df.select(encode_attributes(fields).alias("attr"))
    decoded = encoded.select(*map(attribute, [*fields, "ID"])).first()
    assert tuple(decoded) == ("a;b\n", None, "c", None)


def test_local_time_handles_end_of_dst(check):
    cases = {
        utc("2025-10-26 00:59:59.9"): "2025-10-26-02.59.59",
        utc("2025-10-26 01:00"): "2025-10-26-02.00.00",
    }
    check(times.format_erp_local_time("x", "Europe/Warsaw"), cases, "timestamp")


def test_invalid_timestamps_parse_to_null(check):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2025-01-01",
    ]
    cases = dict.fromkeys(invalid) | {"1970-01-02 00:00:01": 86_401}
    check(F.unix_seconds(times.parse_utc_timestamp("x")), cases)


def test_whitelist_hash_matches_known_digest(check):
    digest = accounts.whitelist_hash(
        F.lit(date(2025, 9, 22)), F.lit("5252248481"), F.col("x"), F.lit(3)
    )
    check(
        digest.substr(1, 32),
        {"12345678901234567890123456": "cde4b0047f9905a18994d8cfdc779423"},
    )


def test_account_mask_keeps_hides_and_overrides_digits(check):
    masked = accounts.masked_account(F.lit("12345678901234567890123456"), "x")
    check(masked, {"XX34567890YYYYXXXXXXXX000Y": "XX345678901234XXXXXXXX0006"})


def test_description_cleaning_and_whitespace_markers(check):
    x = F.col("x")
    # The dirty input strings are synthetic.
    cleaning_cases = {
        '\u00a0a\t"b"\u200b  c': "a b c",
        " \ufeff": None,
        "a\x0b ": "a\x0b",
    }
    check(descriptions.cleaned(x), cleaning_cases)
    check(descriptions.cleaned(descriptions.cleaned(x)), cleaning_cases)
    check(
        descriptions.needs_cleaning(x),
        {'a  "b"': False, "a \u2028": False, "a ": True, "\f": True},
    )
    marker_cases = {" \t": "⟦TRIM⟧", " a\u00a0\tb\u200b\n": "⟦TRIM⟧a⟦NBSP⟧ b⟦ZW⟧⟦TRIM⟧"}
    check(descriptions.mark_whitespace(x), marker_cases)


def test_recipient_deduplication_ignores_case_and_keeps_first_occurrence(check):
    recipients = mail.distinct_ignoring_case(mail.extract_addresses("x"))
    check(recipients, {"B@x; a@x,\tb@X call us": ["B@x", "a@x"], None: []})


def test_very_long_strings_are_not_truncated(check):
    num_repeats = 300_000
    x = F.col("x")
    check(
        F.length(descriptions.mark_whitespace(x)),
        {f"a{' ' * num_repeats}b": num_repeats + 2},
    )
    addresses = ",".join(f"{n % 50_000}@x" for n in range(60_000))
    check(
        F.size(mail.distinct_ignoring_case(mail.extract_addresses("x"))),
        {addresses: 50_000},
    )
    check(
        F.length(documents.split_csv_line("x")[1]),
        {'a,"' + '""b,' * num_repeats + '"': 3 * num_repeats},
    )
