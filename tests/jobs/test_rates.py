from __future__ import annotations

from decimal import Decimal

import pytest

from clerkwork import Tables
from clerkwork.plans.rates import jobs, quotes
from tests.support import (
    assert_rows,
    crash_at_commit,
    run_reference_sql,
    make_tables,
    utc,
)

HEADER = "currency_code,valid_from,currency_rate,conv_factor\n"
TABLE_A = """[{"effectiveDate": "2025-10-24", "rates": [
    {"code": "USD", "mid": 3.6}, {"code": "usd", "mid": 1}, {"code": "JPY", "mid": 2.5E-7}]}]"""
TABLE_C = '[{"rates": [{"code": "EUR", "bid": 4.0}, {"code": "CHF"}]}]'


def make_rate_tables(spark, *fetches: tuple[str, int, str]) -> Tables:
    rows = (
        {"fetch_id": n, "fetched_at": utc("2025-10-24"), "table_id": table_id}
        | {"http_status": status, "body": body}
        for n, (table_id, status, body) in enumerate(fetches)
    )
    return make_tables(spark, rate_tables=rows)


def test_export_writes_one_plain_csv_file_per_table(spark, store, tmp_path):
    def export(*fetches: tuple[str, int, str]) -> dict[str, str]:
        tables = make_rate_tables(spark, *fetches)
        jobs.export_rates(
            tables, store, {"D": "GBP"}, to=str(output_dir), file_name="{table}.csv"
        )
        return {file.name: file.read_text() for file in output_dir.iterdir()}

    output_dir = tmp_path / "for the ERP"
    assert list(export(("B", 200, TABLE_A))) == ["B.csv"]
    with pytest.raises(InterruptedError), crash_at_commit(1):
        export(("A", 200, TABLE_A))
    assert [file.name for file in output_dir.iterdir()] == ["B.csv"]
    # The second download of table A is deliberately truncated.
    fetches = [
        ("A", 200, TABLE_A),
        ("A", 200, TABLE_A[:-2]),
        ("B", 503, ""),
        ("C", 200, TABLE_C),
    ]
    assert export(*fetches, ("D", 200, TABLE_A)) == {
        "A.csv": HEADER
        + "USD,2025-10-24,3.60000000,1\nJPY,2025-10-24,0.00000025,100\n",
        "C.csv": HEADER + "EUR,,2.00000000,1\nCHF,,0.00000000,1\n",
        "D.csv": HEADER,
    }
    assert_rows(store.read("written"), [("A", 2), ("C", 2), ("D", 0)])
    failures = store.read("failed_downloads").select("fetch_id", "reason")
    assert_rows(failures, [(1, "UNREADABLE"), (2, "FAILED_DOWNLOAD")])


def test_quarantines_invalid_downloads_and_codes_with_reason(spark, store):
    jobs.flatten_rates(
        make_rate_tables(spark, ("A", 200, TABLE_A), ("A", 200, '[{"rates": []}]')),
        store,
    )
    quarantine = store.read("quarantine").select(
        "fetch_id", "reason", "entry_no", "code"
    )
    assert_rows(
        quarantine, [(0, "MALFORMED_CODE", 2, "usd"), (1, "NO_RATES", None, None)]
    )


def test_export_rejects_directory_with_unrelated_files(spark, store, tmp_path):
    (tmp_path / "letter.txt").write_text("mine")
    with pytest.raises(ValueError, match="folder of its own"):
        jobs.export_rates(make_rate_tables(spark), store, to=str(tmp_path))
    assert (tmp_path / "letter.txt").exists()


def test_malformed_entry_does_not_affect_other_entries(spark, store):
    # Synthetic malformed downloads.
    bodies = [
        '[{"rates": ["x", {"code": "USD", "mid": 4.1}]}]',
        '[{"rates": [{"code": "EUR", "mid": "4,25"}, {"code": "CHF", "mid": "4.25"}]}, 7]',
        '[{"rates": [{"code": "GBP", "mid": 5}]}],"x":1',
    ]
    jobs.flatten_rates(
        make_rate_tables(spark, *(("A", 200, body) for body in bodies)), store
    )
    actual = store.read("quotes").select(
        "entry_no", "currency_code", "currency_rate", "complete"
    )
    expected = [
        (2, "USD", Decimal("4.1"), True),
        (1, "EUR", 0, False),
        (2, "CHF", 4.25, True),
    ]
    assert_rows(actual, expected)
    reasons = [(0, "MALFORMED_CODE"), (1, "MALFORMED_QUOTE"), (2, "UNREADABLE")]
    assert_rows(store.read("quarantine").select("fetch_id", "reason"), reasons)


def test_history_load_is_order_independent_and_idempotent(spark, store, odd_data):
    fetches = Tables(spark, odd_data)["rate_tables"]
    for batch_filter in (
        "fetch_id >= 50",
        "fetch_id < 20",
        "fetch_id BETWEEN 10 AND 60",
        "fetch_id < 20",
    ):
        jobs.load_rate_history(
            Tables(spark, rate_tables=fetches.where(batch_filter)), store
        )
    current_rates = quotes.get_current_rates(store.read("history"))
    assert_rows(current_rates, run_reference_sql("rates_history_upsert", odd_data))


def test_ignores_invalid_unit_factor_entries():
    factors = quotes.parse_unit_factors("jpy:1, IDR : 10000,HUF:0,EURO:5,ISK:x,USD,:3")
    assert factors == {"JPY": 1, "IDR": 10000, "HUF": 100, "ISK": 100}
