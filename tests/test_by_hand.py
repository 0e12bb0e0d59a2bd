"""Small test cases with manually computed expected results. All rows are synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from clerkwork.plans.runs import discover_queries
from tests.odd_tables import write_empty_tables
from tests.support import make_arrow_table, assert_rows, attr, utc

VALID_NIP = "5252248481"
MISTYPED_NIP = "5252248480"
OPEN = {"authorizer": "ANN", "objstate": "Unacknowledged"}


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on the given tables; all other tables start empty."""
    write_empty_tables(tmp_path)

    def run_query(name: str, **tables: list[dict]):
        for table, records in tables.items():
            pq.write_table(
                make_arrow_table(table, records), tmp_path / f"{table}.parquet"
            )
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def rows(columns: str, *values: tuple, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in values]


def timestamp_at_minute(minute: float):
    return utc("2025-10-24") + timedelta(minutes=minute)


def day(day_of_month: int) -> date:
    return date(2025, 10, day_of_month)


def machine(*state_lines: str, **series: list[int | None]) -> dict[str, list[dict]]:
    """Build tables for machine m, whose sensors are polled each minute and abnormal above 60.
    None is a timeout and 503 an HTTP error. The n-th sensor's reading IDs start at 100 * n.
    """
    lines = [
        ("devices", f"{name},m,S1,http://a.example,THRESHOLD:UP,60") for name in series
    ]
    lines += [("states", line) for line in state_lines]
    readings = [
        (
            100 * n + minute,
            f"m::{name}",
            timestamp_at_minute(minute),
            timestamp_at_minute(minute),
            v if v in (None, 503) else 200,
            str(v),
        )
        for n, (name, values) in enumerate(series.items())
        for minute, v in enumerate(values)
    ]
    return {
        "tool_files": rows(
            "line_id file_kind line_text", *((n, *x) for n, x in enumerate(lines))
        ),
        "sensor_readings": rows(
            "reading_id device_key polled_at received_at http_status body",
            *readings,
            *readings[:3],
        ),
    }


def test_episodes_count_suppressed_reports_and_skip_already_open_alerts(query):
    tables = machine("m::b,70,5,1", a=[70] * 7 + [60] + [80] * 5, b=[70] * 6 + [50])
    expected = [
        (4, "m::a", timestamp_at_minute(4), timestamp_at_minute(7), 180.0, 2),
        (12, "m::a", timestamp_at_minute(12), None, None, 0),
    ]
    assert_rows(query("alert_episodes", **tables), expected)


def test_adjacent_episodes_merge_into_one_incident(query):
    a = [70] * 5 + [50]
    b = [50] + [70] * 5 + [50]
    c = [50] * 3 + [70] * 5
    expected = [
        ("M", timestamp_at_minute(4), timestamp_at_minute(6), 2, 2),
        ("M", timestamp_at_minute(7), None, 1, 1),
    ]
    assert_rows(query("machine_incidents", **machine(a=a, b=b, c=c)), expected)


def test_outage_requires_three_consecutive_failed_polls(query):
    tables = machine(a=[None, 503, 1, 503, None, None, 1, 503, 503, 503, 503])
    expected = [
        (3, "M::A", timestamp_at_minute(3), 3, 2, timestamp_at_minute(6)),
        (7, "M::A", timestamp_at_minute(7), 4, 0, None),
    ]
    assert_rows(query("sensor_outages", **tables), expected)


def test_abnormal_streak_alerts_once_per_retry_count(query):
    tables = machine(a=[70, 80, 80, 80, 90, 90, 50, 70, 70], b=[70])
    expected = [("S1", 1, 3, 2, 0.0), ("S1", 2, 2, 1, 90.0), ("S1", 3, 1, 1, 180.0)]
    assert_rows(query("alert_retry_sweep", **tables), expected)


def test_fluctuating_streak_is_missed_by_default_and_not_reset_by_timeout(query):
    tables = machine(
        a=[70, 71, None, 72, 73, 74, 75], b=[90] + [70] * 5, c=[70] * 4 + [60, 70]
    )
    expected = [
        (5, "m::a", timestamp_at_minute(5), 74.0, 6, True),
        (104, "m::b", timestamp_at_minute(4), 70.0, 6, False),
    ]
    assert_rows(query("alerts_any_abnormal", **tables), expected)


def test_invoice_reconciliation_reports_each_mismatch_type(query):
    amount = Decimal("10.00")
    headers = [
        ("new", "AWAITAUTH"),
        ("yes", "AWAITAUTH"),
        ("old", None),
        ("fine", "AWAITAUTH"),
    ]
    documents = rows(
        "objid status amount",
        ("yes", "pending", "10"),
        ("yes", "accepted", "10.005"),
        ("old", "pending", "١٢"),
        ("fine", "pending", "10.004"),
        ("lost", "accepted", "1,5"),
        updated_at="2025-10-24 10:00:00",
    )
    lines = enumerate(map(json.dumps, documents))
    mismatches = query(
        "invoice_status_reconcile",
        supplier_invoices=rows(
            "objid message_id", *headers, gross_dom_amount=amount, auth_steps=[OPEN]
        ),
        tool_files=rows("line_id line_text", *lines, file_kind="invoice_status"),
    )
    expected = [
        ("new", "NEVER_SENT", amount, None),
        ("yes", "NOT_AUTHORIZED_YET", amount, Decimal("10.01")),
        ("yes", "AMOUNT_DIFFERS", amount, Decimal("10.01")),
        ("old", "STALE_REQUEST", amount, None),
        ("lost", "UNKNOWN_INVOICE", None, None),
    ]
    assert_rows(mismatches, expected)


def test_aging_buckets_end_at_7_and_30_days(query):
    times = [
        "2025-11-02",
        "2025-10-25",
        "2025-10-24 23:59",
        "2025-10-02",
        "2025-10-01 23:59",
    ]
    arrivals = zip(map(utc, times), [1, -3, 10, 20, None])
    pending_fields = {
        "company": "K",
        "message_id": "AWAITAUTH",
        "auth_steps": [OPEN, OPEN],
    }
    invoices = rows("arrived_at gross_dom_amount", *arrivals, **pending_fields)
    expected = [
        ("K", "ANN", "0-7", 2, -2, utc(times[1])),
        ("K", "ANN", "8-30", 2, 30, utc(times[3])),
        ("K", "ANN", "over 30", 1, 0, utc(times[4])),
    ]
    assert_rows(query("invoice_backlog_aging", supplier_invoices=invoices), expected)


def test_data_quality_rolls_up_by_company_and_party_type(query):
    parties = rows(
        "party_type party_id association_no country companies",
        ("CUSTOMER", "1", MISTYPED_NIP, "POLSKA", ["A", "B", "A"]),
        ("SUPPLIER", "1", None, "Poland", ["A"]),
        ("SUPPLIER", "2", MISTYPED_NIP, "POLAND", []),
        country_db="PL",
    )
    columns = "company prop_code prop_value"
    party_key = {"party_type": "CUSTOMER", "party_id": "1"}
    # A whitespace-only number counts as present.
    properties = rows(columns, ("A", "REGON", " "), ("A", "KRS", None), **party_key)
    expected = [
        ("A", "CUSTOMER", 1, 1, 0, 1, 0, 1),
        ("A", "SUPPLIER", 1, 0, 1, 0, 0, 0),
        ("A", None, 2, 1, 1, 1, 0, 1),
        ("B", "CUSTOMER", 1, 1, 0, 1, 1, 1),
        ("B", None, 1, 1, 0, 1, 1, 1),
        (None, None, 3, 2, 1, 2, 1, 2),
    ]
    quality = query(
        "company_data_quality", party_info=parties, party_properties=properties
    )
    assert_rows(quality, expected)


def erp_rows(*records: tuple[str, str]) -> list[dict]:
    numbered = ((str(n), *row) for n, row in enumerate(records))
    return rows("objid source_table attr", *numbered, install_id="i")


def test_role_sets_ignore_order_and_duplicates_but_are_case_sensitive(query):
    grants = ["ann a", "ann B", "Zoe B", "Zoe a", "Zoe a", "bob a", "bob b"]
    fields = (attr(USER_ID=user, ROLE=role) for user, role in map(str.split, grants))
    groups = query(
        "role_set_groups", erp_rows=erp_rows(*(("user_role", f) for f in fields))
    )
    assert_rows(groups, [("i", "Zoe", ["B", "a"], 2), ("i", "bob", ["a", "b"], 1)])


def test_catalog_lists_attributes_once_per_parent_and_drops_orphans(query):
    field = {"LU": "Part", "LU_TYPE": "CUSTOM_FIELD"}
    records = erp_rows(
        *[("custom_field_attributes", attr(**field, ATTRIBUTE_NAME="HUE", NOTE="a;b"))]
        * 2,
        (
            "custom_field_attributes",
            attr(LU="Part", LU_TYPE="INFO_CARD", ATTRIBUTE_NAME="X"),
        ),
        ("custom_fields_tab", attr(**field, PO_ID="p1")),
        ("custom_fields_tab", attr(**field, PO_ID="p2")),
        ("custom_menu", attr(MENU_ID="5", WINDOW="w", PO_ID="p3")),
        ("custom_menu_text", attr(MENU_ID="5", TITLE="Send", LANGUAGE_CODE="en")),
        ("custom_enumerations", attr(LU="Size", USED_DB="TRUE")),
    )
    expected = [
        ("i", "Part", "CUSTOM_FIELD", None, "HUE", None, None, "a;b", "p1"),
        ("i", "Part", "CUSTOM_FIELD", None, "HUE", None, None, "a;b", "p2"),
        ("i", "w", "CUSTOM_MENU", "Send", "5", "TRUE", "TRUE", None, "p3"),
        ("i", "Size", "CUSTOM_ENUMERATION", None, "Size", "TRUE", None, None, None),
    ]
    assert_rows(query("artifact_full_catalog", erp_rows=records), expected)


def test_collision_check_normalizes_only_dirty_descriptions(query):
    texts = ["a b", ' "a"\u00a0 b', "a\u200b b", "a b", "a  b", "A b "]
    texts += ["a\x0bb", "\u2003", " ", None]
    numbered = ((str(n + 8), text) for n, text in enumerate(texts))
    catalog = rows("catalog_no catalog_desc", *numbered, contract="S")
    collisions = query("catalog_desc_collisions", sales_catalog=catalog)
    assert_rows(collisions, [("S", "a b", 4, 3, "10", "9")])
    assert_rows(query("catalog_dirt_profile"), [("S", 10, 1, 3, 1, 1, 1, 5, 1)])


def test_conversion_prefers_table_a_on_ties_and_rounds_half_away_from_zero(query):
    def make_rates_json(effective_day: int, **mid_rates: float) -> str:
        rates = [{"code": code, "mid": mid} for code, mid in mid_rates.items()]
        return json.dumps([{"effectiveDate": str(day(effective_day)), "rates": rates}])

    fetches = rows(
        "fetch_id table_id body",
        (1, "A", make_rates_json(20, EUR=4.5, JPY=2.5)),
        (2, "B", make_rates_json(20, EUR=9)),
        (3, "B", make_rates_json(22, EUR=5)),
        (4, "C", make_rates_json(21, EUR=7)),
        fetched_at=timestamp_at_minute(0),
        http_status=200,
    )
    expected = [
        ("tie", "EUR", Decimal("-0.01"), day(21), day(20), Decimal("-0.05")),
        ("newer", "EUR", 2, day(22), day(22), 10),
        ("early", "EUR", 2, day(19), None, None),
        ("hundreds", "JPY", 101, day(30), day(20), Decimal("2.53")),
        ("home", "PLN", 3, day(1), None, 3),
        ("case", "eur", 3, day(30), None, None),
        ("unknown", "EUR", None, day(30), day(22), None),
    ]
    items = rows("objid currency amount check_date", *(row[:4] for row in expected))
    converted = query("payments_in_pln", rate_tables=fetches, payment_items=items)
    assert_rows(converted, [row[:3] + row[4:] for row in expected])


def test_tax_ids_and_accounts_are_compared_by_digits_only(query):
    account = "12" * 13
    master_records = [("SUPPLIER", "s", "PL 12"), ("CUSTOMER", "c", "1")]
    parties = rows("party_type party_id association_no", *master_records)
    items = rows(
        "supplier_id tax_id_number address_id check_date",
        ("s", "1-2", f"PL {account}", day(1)),
        ("s", "012", account, day(3)),
        ("s", "0 12", account[1:], day(5)),
        ("s", "none", account, day(9)),
        ("c", "7", "3" * 26, day(1)),
    )
    mismatches = query(
        "payment_tax_id_mismatch", party_info=parties, payment_items=items
    )
    assert_rows(mismatches, [("s", "012", "12", 2, day(3), day(5))])
    assert_rows(query("payment_shared_accounts"), [(account, 2, 2, day(3))])


def test_tax_number_repair_status_summary_and_duplicate_detection(query):
    parties = rows(
        "party_type party_id party_name country_db association_no companies",
        ("CUSTOMER", "1", "abc", " pl", f"PL-{VALID_NIP}", ["A", None]),
        ("SUPPLIER", "1", "Xyz", "PL", VALID_NIP, ["A", "B"]),
        ("CUSTOMER", "2", "b", "PL", MISTYPED_NIP, None),
        ("CUSTOMER", "3", "c", "PL", "2552248481", None),
        ("CUSTOMER", "4", "d", "PL", "DE123456789", None),
        ("CUSTOMER", "5", "e", "US", "US111111111", None),
        ("CUSTOMER", "6", "f", "US", "111111111", None),
    )
    expected_repairs = [
        ("CUSTOMER", "2", MISTYPED_NIP, VALID_NIP, "DIGIT", 2),
        ("CUSTOMER", "3", "2552248481", VALID_NIP, "SWAP", 2),
    ]
    assert_rows(query("tax_number_repair", party_info=parties), expected_repairs)
    expected_statuses = [
        ("PL", "CUSTOMER", "VAT_PL_OK", 1, 0.25),
        ("PL", "CUSTOMER", "VAT_CHECKSUM_FAIL", 2, 0.5),
        ("PL", "CUSTOMER", "DROPPED", 1, 0.25),
        ("PL", "SUPPLIER", "VAT_PL_OK", 1, 1.0),
        ("US", "CUSTOMER", "FORMAT_ONLY", 1, 0.5),
        ("US", "CUSTOMER", "NOT_VAT_LIKE", 1, 0.5),
    ]
    assert_rows(query("tax_status_summary"), expected_statuses)
    assert_rows(query("party_shared_tax_numbers"), [("PL", VALID_NIP, 1, 1, 2, "Xyz")])
