"""Checks for queries without an exact expected output: estimates, predictions and email messages."""

from __future__ import annotations

import email
import email.policy
import math
from base64 import b64decode, b64encode
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from statistics import mean, median

from tests.brute_force import (
    by,
    compute_list_hash,
    order_mail_drafts,
    select_columns,
    stated,
)
from tests.support import assert_rows, read_table_rows, utc


def _is_approx_quantile(
    value: float, sorted_values: list[float], quantile: float, tolerance: float
) -> bool:
    ranks = range(
        bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value) + 1
    )
    return any(
        abs(rank - quantile * len(sorted_values)) <= tolerance * len(sorted_values) + 1
        for rank in ranks
    )


def _load_items_with_nip_and_account(data_dir: str) -> list[dict]:
    items = by(read_table_rows(data_dir, "payment_items"), "objid")
    normalized = stated("payment_account_normalize", data_dir)
    return [
        items[row["objid"]] | row for row in normalized if row["nip"] and row["account"]
    ]


def check_payment_account_estimate(rows: list[dict], data_dir: str) -> None:
    pairs_by_group = defaultdict(list)
    for item in _load_items_with_nip_and_account(data_dir):
        for company in (item["company"], None):
            pairs_by_group[item["check_date"], company].append(
                (item["nip"], item["account"])
            )
    expected_counts = [(*key, len(pairs)) for key, pairs in pairs_by_group.items()]
    assert_rows(
        select_columns(rows, "check_date", "company", "item_count"), expected_counts
    )
    for row in rows:
        exact_count = len(set(pairs_by_group[row["check_date"], row["company"]]))
        assert abs(row["pair_estimate"] - exact_count) <= max(2, 0.05 * exact_count)


def check_whitelist_prefilter(rows: list[dict], data_dir: str) -> None:
    index = stated("whitelist_index_build", data_dir)
    whitelist = by(index, "list_date", "entry_hash")
    rounds = dict(select_columns(index, "list_date", "rounds"))
    items = select_columns(
        _load_items_with_nip_and_account(data_dir),
        "objid",
        "check_date",
        "nip",
        "account",
    )
    expected_probes = [
        (objid, day, compute_list_hash(day, nip, account, rounds[day]))
        for objid, day, nip, account in items
        if day in rounds
    ]
    assert_rows(
        select_columns(rows, "objid", "check_date", "probe_hash"), expected_probes
    )
    results = set(select_columns(rows, "check_date", "probe_hash", "maybe_listed"))
    assert len(results) == len({result[:2] for result in results})
    assert all(passed for day, digest, passed in results if (day, digest) in whitelist)
    false_positive_flags = [
        passed for day, digest, passed in results if (day, digest) not in whitelist
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def _load_requested_invoices(data_dir: str) -> list[dict]:
    """Return invoices with a request time, adding ``delay`` in seconds if accepted at or after it."""
    invoices = by(read_table_rows(data_dir, "supplier_invoices"), "objid")
    rows = []
    for status in stated("invoice_status_latest", data_dir):
        created_at = status["created_at"]
        accepted_at = status["accepted_at"]
        if status["objid"] in invoices and created_at:
            is_accepted = (
                status["status"] == "accepted"
                and accepted_at
                and accepted_at >= created_at
            )
            delay = (accepted_at - created_at).total_seconds() if is_accepted else None
            rows.append(invoices[status["objid"]] | status | {"delay": delay})
    return rows


def check_invoice_delay_quantiles(rows: list[dict], data_dir: str) -> None:
    delays = defaultdict(list)
    for company, delay in select_columns(
        _load_requested_invoices(data_dir), "company", "delay"
    ):
        if delay is not None:
            delays[company].append(delay)
    assert_rows(
        select_columns(rows, "company", "invoices"),
        [(c, len(group)) for c, group in delays.items()],
    )
    for row in rows:
        assert row["p50_seconds"] <= row["p90_seconds"]
        assert _is_approx_quantile(
            row["p50_seconds"], sorted(delays[row["company"]]), 0.5, 0.01
        )
        assert _is_approx_quantile(
            row["p90_seconds"], sorted(delays[row["company"]]), 0.9, 0.01
        )


def check_invoice_delay_model(rows: list[dict], data_dir: str) -> None:
    cutoff = datetime(2025, 10, 1)
    requests = _load_requested_invoices(data_dir)
    holdout = [r for r in requests if r["created_at"] >= cutoff]
    expected = [
        (objid, delay and delay / 3600)
        for objid, delay in select_columns(holdout, "objid", "delay")
    ]
    assert_rows(select_columns(rows, "objid", "actual_hours"), expected)
    assert all(0 <= row["predicted_hours"] < math.inf for row in rows)

    train_delays = [
        r["delay"]
        for r in requests
        if r["delay"] is not None and r["accepted_at"] < cutoff
    ]
    labeled = [row for row in rows if row["actual_hours"] is not None]
    if len(train_delays) >= 200 and len(labeled) >= 100:
        log_pairs = [
            tuple(map(math.log1p, p))
            for p in select_columns(labeled, "actual_hours", "predicted_hours")
        ]
        baseline = math.log1p(median(train_delays) / 3600)
        assert mean(abs(a - p) for a, p in log_pairs) <= 0.7 * mean(
            abs(a - baseline) for a, _ in log_pairs
        )


def _load_readings_by_device(data_dir: str) -> dict[str, list[dict]]:
    polls = by(read_table_rows(data_dir, "sensor_readings"), "reading_id")
    readings_by_device = defaultdict(list)
    for row in stated("reading_extract", data_dir):
        if row["reading_value"] is not None:
            poll = polls[row["reading_id"]]
            readings_by_device[poll["device_key"].upper()].append(poll | row)
    return readings_by_device


def check_sensor_value_quantiles(rows: list[dict], data_dir: str) -> None:
    readings_by_device = _load_readings_by_device(data_dir)
    assert_rows(
        select_columns(rows, "device", "readings"),
        [(d, len(group)) for d, group in readings_by_device.items()],
    )
    for row in rows:
        values = sorted(
            reading["reading_value"] for reading in readings_by_device[row["device"]]
        )
        assert row["p01"] <= row["p50"] <= row["p99"]
        for column, quantile in {"p01": 0.01, "p50": 0.5, "p99": 0.99}.items():
            assert _is_approx_quantile(row[column], values, quantile, 0.005)


def check_sensor_range_learning(rows: list[dict], data_dir: str) -> None:
    expected = []
    for device, readings in _load_readings_by_device(data_dir).items():
        holdout = [r for r in readings if r["polled_at"] >= utc("2025-10-27")]
        if len(readings) - len(holdout) >= 50:
            expected += [(r["reading_id"], device, r["reading_value"]) for r in holdout]
    assert_rows(select_columns(rows, "reading_id", "device", "reading_value"), expected)
    assert len(set(select_columns(rows, "device", "usual_low", "usual_high"))) == len(
        by(rows, "device")
    )

    outcomes = dict(
        select_columns(stated("reading_evaluate", data_dir), "reading_id", "outcome")
    )
    anomaly_flags = defaultdict(list)
    for row in rows:
        assert row["unusual"] != (
            row["usual_low"] <= row["reading_value"] <= row["usual_high"]
        )
        anomaly_flags[outcomes[row["reading_id"]]].append(row["unusual"])
    if min(len(anomaly_flags["ABNORMAL"]), len(anomaly_flags["NORMAL"])) >= 200:
        assert mean(anomaly_flags["ABNORMAL"]) >= 0.85
        assert mean(anomaly_flags["NORMAL"]) <= 0.15


def area_under_roc(rows: list[dict]) -> float:
    neg_scores = sorted(row["risk"] for row in rows if not row["fault_ahead"])
    pos_scores = (row["risk"] for row in rows if row["fault_ahead"])
    return mean(
        (bisect_left(neg_scores, s) + bisect_right(neg_scores, s)) / 2 / len(neg_scores)
        for s in pos_scores
    )


def check_alert_early_warning(rows: list[dict], data_dir: str) -> None:
    rules = by(stated("device_rules_load", data_dir), "device_key")
    readings_by_device = defaultdict(list)
    for reading in sorted(
        stated("reading_streaks", data_dir), key=lambda row: row["n"]
    ):
        if rules[reading["device_key"]]["alert_type"] != "BINARY":
            readings_by_device[reading["device_key"]].append(reading)
    expected = []
    for device_key, readings in readings_by_device.items():
        abnormal_mask = "".join(
            "x" if reading["abnormal"] else "." for reading in readings
        )
        expected += [
            (
                reading["reading_id"],
                device_key,
                "xxxxx" in abnormal_mask[i + 1 : i + 10],
            )
            for i, reading in enumerate(readings)
            if not reading["abnormal"]
            and reading["polled_at"] >= datetime(2025, 10, 27)
        ]
    assert_rows(
        select_columns(rows, "reading_id", "device_key", "fault_ahead"), expected
    )
    assert all(0 <= row["risk"] <= 1 for row in rows)
    positive_count = sum(row["fault_ahead"] for row in rows)
    if min(positive_count, len(rows) - positive_count) >= 100:
        assert area_under_roc(rows) >= 0.85


def check_order_mail_files(rows: list[dict], data_dir: str) -> None:
    drafts = {draft[0]: draft for draft in order_mail_drafts(data_dir)}
    assert sorted(row["order_no"] for row in rows) == sorted(drafts)
    for row in rows:
        _, _, recipients, _, subject, file_name, body, pdf_base64 = drafts[
            row["order_no"]
        ]
        assert row["eml_name"] == file_name.removesuffix(".pdf") + ".eml"
        assert (
            row["subject_header"]
            == f"=?UTF-8?B?{b64encode(subject.encode()).decode()}?="
        )
        assert (row["to_header"], row["pdf_bytes"]) == (
            ", ".join(recipients),
            len(b64decode(pdf_base64)),
        )
        lines = row["eml_text"].split("\r\n")
        assert lines[-1] == "" and all(
            len(line) <= 76 or ": " in line for line in lines
        )
        message = email.message_from_string(
            row["eml_text"], policy=email.policy.default
        )
        text_part, attachment = message.iter_parts()
        assert (message["Subject"], message["X-Unsent"], text_part.get_content()) == (
            subject,
            "1",
            body,
        )
        assert (attachment.get_filename(), attachment.get_content()) == (
            file_name,
            b64decode(pdf_base64),
        )
