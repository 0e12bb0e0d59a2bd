"""Row-by-row reference implementations for queries needing SHA-512 or XML, which SQL lacks."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from functools import cache
from itertools import pairwise
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from clerkwork.plans.orders.drafts import TEMPLATES
from tests.support import attr, run_reference_sql, read_table_rows

WHITESPACE = " \t\n\x0b\f\r"


@cache
def stated(name: str, data_dir: str) -> list[dict]:
    return run_reference_sql(name, data_dir).to_pylist()


def by(rows: list[dict], *key: str) -> dict:
    return {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }


def select_columns(rows: list[dict], *columns: str) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in rows]


def strip_to_none(text: str | None) -> str | None:
    return (text or "").strip(WHITESPACE) or None


def compute_list_hash(day: date, nip: str, account: str, rounds: int) -> str:
    text = f"{day:%Y%m%d}{nip}{account}"
    for _ in range(rounds):
        text = hashlib.sha512(text.encode()).hexdigest()
    return text


@cache
def checked_payments(data_dir: str) -> list[dict]:
    index = stated("whitelist_index_build", data_dir)
    entries = by(index, "list_date", "entry_hash")
    rounds = dict(select_columns(index, "list_date", "rounds"))
    masks = by(stated("whitelist_masks", data_dir), "list_date", "mask")
    items = by(read_table_rows(data_dir, "payment_items"), "objid")
    candidates = defaultdict(list)
    for row in stated("whitelist_mask_candidates", data_dir):
        mask_ord = masks[items[row["objid"]]["check_date"], row["mask"]]["mask_ord"]
        candidates[row["objid"]].append((mask_ord, row["masked_account"], row["mask"]))

    results = []
    for normalized in stated("payment_account_normalize", data_dir):
        if normalized["readiness"] not in ("READY", "NO_ACCOUNT"):
            continue
        item = items[normalized["objid"]] | normalized
        day, nip = item["check_date"], item["nip"]
        outcome = ("NO_LIST", None, None)
        if day in rounds:
            outcome = (
                "NIE FIGURUJE",
                compute_list_hash(day, nip, "", rounds[day]),
                None,
            )
            item_candidates = [
                (0, item["account"], None),
                *sorted(candidates[item["objid"]]),
            ]
            for _, account, mask in reversed(
                item_candidates if item["account"] else []
            ):
                digest = compute_list_hash(day, nip, account, rounds[day])
                if (day, digest) in entries:
                    outcome = ("FIGURUJE", digest, mask)
        results.append(item | dict(zip(("verdict", "used_hash", "used_mask"), outcome)))
    return results


def whitelist_payment_check(data_dir: str) -> list[tuple]:
    columns = "objid company proposal_id check_date nip verdict used_hash used_mask"
    return select_columns(checked_payments(data_dir), *columns.split())


def whitelist_check_stream(data_dir: str) -> list[tuple]:
    return select_columns(
        checked_payments(data_dir), "objid", "check_date", "verdict", "used_hash"
    )


def whitelist_write_back(data_dir: str) -> list[tuple]:
    rows = []
    for item in checked_payments(data_dir):
        if (verdict := item["verdict"]) != "NO_LIST":
            evidence = f"{item['check_date']}|{item['used_hash']}"
            change = f"CF$_BIALALISTADATA\x1f{evidence}\x1eCF$_BIALALISTAODP\x1f{verdict}\x1e"
            rows.append((item["objid"], item["objversion"], verdict, evidence, change))
    return rows


def whitelist_proposal_summary(data_dir: str) -> list[tuple]:
    outcomes = dict(
        select_columns(
            stated("payment_account_normalize", data_dir), "objid", "readiness"
        )
    )
    outcomes.update(select_columns(checked_payments(data_dir), "objid", "verdict"))
    proposals = defaultdict(Counter)
    for item in read_table_rows(data_dir, "payment_items"):
        proposals[item["company"], item["proposal_id"]][outcomes[item["objid"]]] += 1
    rows = []
    for key, outcome_counts in proposals.items():
        counts = [
            outcome_counts[name]
            for name in ("FIGURUJE", "NIE FIGURUJE", "NO_LIST", "NO_TAX_ID")
        ]
        rows.append(
            (
                *key,
                outcome_counts.total(),
                *counts,
                outcome_counts.total() - sum(counts),
                not any(counts[1:]),
            )
        )
    return rows


def whitelist_verdict_changes(data_dir: str) -> list[tuple]:
    checked_items = [
        i for i in checked_payments(data_dir) if i["account"] and i["used_hash"]
    ]
    daily_verdicts = sorted(
        set(select_columns(checked_items, "nip", "account", "check_date", "verdict"))
    )
    return [
        (*current[:3], previous[2], "ADDED" if current[3] == "FIGURUJE" else "REMOVED")
        for previous, current in pairwise(daily_verdicts)
        if previous[:2] == current[:2] and previous[3] != current[3]
    ]


def unlisted_exposure(data_dir: str) -> list[tuple]:
    pln_amounts = dict(
        select_columns(stated("payments_in_pln", data_dir), "objid", "amount_pln")
    )
    companies = defaultdict(lambda: defaultdict(list))
    for item in checked_payments(data_dir):
        if item["verdict"] == "NIE FIGURUJE":
            companies[item["company"]][item["supplier_id"]].append(
                pln_amounts[item["objid"]]
            )
    rows = []
    for company, amounts in companies.items():
        ranked = sorted(
            (-sum(filter(None, amounts[supplier]), Decimal()), supplier)
            for supplier in amounts
        )
        for rank, (negated_total, supplier) in enumerate(ranked[:20], 1):
            rows.append(
                (
                    company,
                    supplier,
                    rank,
                    len(amounts[supplier]),
                    amounts[supplier].count(None),
                    -negated_total,
                )
            )
    return rows


def unlisted_payment_remedies(data_dir: str) -> list[tuple]:
    index = stated("whitelist_index_build", data_dir)
    entries = by(index, "list_date", "entry_hash")
    rounds = dict(select_columns(index, "list_date", "rounds"))
    masks = select_columns(stated("whitelist_masks", data_dir), "list_date", "mask")
    usage_counts = Counter(
        select_columns(stated("payment_account_normalize", data_dir), "nip", "account")
    )
    parties = by(read_table_rows(data_dir, "party_info"), "party_type", "party_id")

    @cache
    def is_whitelisted(day: date, nip: str | None, account: str | None) -> bool:
        if not (nip and account):
            return False
        candidates = [account] + [
            "".join(
                digit if mask_char == "Y" else mask_char
                for mask_char, digit in zip(mask, account)
            )
            for list_date, mask in masks
            if list_date == day
            and re.match(re.sub("[XY]", ".", mask[2:10]), account[2:])
        ]
        return any(
            (day, compute_list_hash(day, nip, candidate, rounds[day])) in entries
            for candidate in candidates
        )

    rows = []
    for item in checked_payments(data_dir):
        if item["verdict"] == "NIE FIGURUJE":
            day, nip, account = item["check_date"], item["nip"], item["account"]
            known_accounts = (
                (-count, other)
                for (owner_nip, other), count in usage_counts.items()
                if owner_nip == nip
            )
            alternatives = sorted(
                entry for entry in known_accounts if is_whitelisted(day, nip, entry[1])
            )
            master_nip = parties["SUPPLIER", item["supplier_id"]]["association_no"]
            master_nip = re.sub("[^0-9]", "", master_nip or "")
            remedy = (
                ("ACCOUNT", nip, alternatives[0][1])
                if alternatives
                else ("NONE", None, None)
            )
            remedy = (
                ("TAX_ID", master_nip, account)
                if is_whitelisted(day, master_nip, account)
                else remedy
            )
            rows.append((item["objid"], nip, account, len(alternatives), *remedy))
    return rows


def supplier_compliance_scorecard(data_dir: str) -> list[tuple]:
    findings = by(stated("tax_number_report", data_dir), "party_type", "party_id")
    identities = stated("party_property_pivot", data_dir)
    gap_counts = Counter(
        select_columns(identities, "party_type", "party_id", "has_gap")
    )
    verdict_counts = Counter(
        select_columns(checked_payments(data_dir), "supplier_id", "verdict")
    )
    mail_lists = by(stated("supplier_mail_list", data_dir), "supplier_id")
    invoices = by(read_table_rows(data_dir, "supplier_invoices"), "objid")
    pending = stated("invoice_approval_sync", data_dir)
    pending = Counter(invoices[row["objid"]]["supplier_id"] for row in pending)
    parties = select_columns(
        read_table_rows(data_dir, "party_info"), "party_type", "party_id", "country"
    )
    return [
        (
            party_id,
            findings.get((party_type, party_id), {}).get("validation_status"),
            (
                gap_counts[party_type, party_id, True]
                if country in ("POLAND", "POLSKA")
                else 0
            ),
            verdict_counts[party_id, "NIE FIGURUJE"],
            not mail_lists[party_id]["recipients"],
            pending[party_id],
        )
        for party_type, party_id, country in parties
        if party_type == "SUPPLIER"
    ]


def order_mail_drafts(data_dir: str) -> list[tuple]:
    pdfs = dict(
        select_columns(stated("order_print_lookup", data_dir), "order_no", "pdf_base64")
    )
    mail_lists = dict(
        select_columns(
            stated("supplier_mail_list", data_dir), "supplier_id", "recipients"
        )
    )
    rows = []
    for order in read_table_rows(data_dir, "purchase_orders"):
        order_no = order["order_no"]
        vendor = order["vendor_no"]
        language_code = order["language_code"]
        if order["objstate"] in ("Confirmed", "Released") and pdfs[order_no]:
            language = "pl" if (language_code or "").upper() == "PL" else "en"
            subject = (
                "Zamówienie zakupu " if language == "pl" else "Purchase Order "
            ) + order_no
            file_stem = (
                "Zamowienie_zakupu_nr_" if language_code == "pl" else "Purchase_Order_"
            ) + order_no
            body = TEMPLATES[language].body.replace("{orderNo}", order_no)
            recipients = mail_lists.get(vendor) or ["missing.address@example.com"]
            rows.append(
                (
                    order_no,
                    vendor,
                    recipients,
                    language,
                    subject,
                    f"{file_stem}.pdf",
                    body,
                    pdfs[order_no],
                )
            )
    return rows


def _parse_xml_body(call: dict) -> minidom.Document | None:
    try:
        return minidom.parseString(strip_to_none(call["body"]) or "")
    except ExpatError:
        return None


def _node_text(node: minidom.Node) -> str:
    is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
    return node.data if is_text else "".join(map(_node_text, node.childNodes))


def _child_text(record: minidom.Element, tag_pattern: str) -> str | None:
    matches = [
        c
        for c in record.childNodes
        if re.fullmatch(tag_pattern, c.localName or "", re.I)
    ]
    return strip_to_none(_node_text(matches[0])) if matches else None


@cache
def _load_calls(data_dir: str) -> dict[int, dict]:
    return by(read_table_rows(data_dir, "registry_calls"), "call_id")


def registry_search_parse(data_dir: str) -> list[tuple]:
    def parse_search(call: dict) -> tuple:
        body = strip_to_none(call["body"])
        if call["fault"] is not None:
            return "ERROR", None, None, None, call["fault"]
        if body is None or "<" not in body:
            return "NOT_FOUND", None, None, None, body
        if (document := _parse_xml_body(call)) is None:
            return "ERROR", None, None, None, "Malformed XML"
        for record in document.getElementsByTagNameNS("*", "dane")[:1]:
            tag_patterns = ("regon(9zn|14zn)?", "krs", "nazwa")
            regon, krs, name = (
                _child_text(record, pattern) for pattern in tag_patterns
            )
            return "FOUND" if regon or name else "NOT_FOUND", regon, krs, name, None
        return "NOT_FOUND", None, None, None, None

    searches = (
        call for call in _load_calls(data_dir).values() if call["report_ord"] == 0
    )
    return [(call["call_id"], call["nip"], *parse_search(call)) for call in searches]


def registry_report_parse(data_dir: str) -> list[tuple]:
    prefix = "((praw|fiz|lp)_)"
    rows = []
    for call in _load_calls(data_dir).values():
        if (
            call["report_ord"] > 0
            and call["fault"] is None
            and (document := _parse_xml_body(call))
        ):
            record = [
                *document.getElementsByTagNameNS("*", "dane"),
                document.documentElement,
            ][0]
            register = (
                _child_text(record, f"{prefix}rodzajRejestruEwidencji_Nazwa") or ""
            )
            krs = _child_text(record, f"{prefix}?krs")
            if "rejestr przedsiębiorc" in register.lower():
                krs = _child_text(record, f"{prefix}numerWRejestrzeEwidencji") or krs
            name = _child_text(record, f"{prefix}?nazwa")
            rows.append(
                (call["call_id"], call["lookup_id"], call["report_ord"], name, krs)
            )
    return rows


@cache
def registry_lookup_results(data_dir: str) -> list[dict]:
    calls = _load_calls(data_dir)
    reports = sorted(
        registry_report_parse(data_dir), key=lambda r: (r[2], r[0]), reverse=True
    )
    preferred_reports = {report[1]: report[3:] for report in reports}
    searches = sorted(
        (calls[s[0]]["called_at"], *s) for s in registry_search_parse(data_dir)
    )
    results = {}
    for called_at, call_id, nip, status, regon, krs, name, message in searches:
        if status == "FOUND" and regon:
            report_name, report_krs = preferred_reports.get(
                calls[call_id]["lookup_id"], (None, None)
            )
            name, krs = name or report_name, krs or report_krs
        results[nip] = {"nip": nip, "status": status, "regon": regon, "krs": krs}
        results[nip] |= {
            "firm_name": name,
            "error_message": message,
            "checked_at": called_at,
        }
    return list(results.values())


registry_results_stream = registry_lookup_results


def _load_nips(data_dir: str) -> dict[tuple, str]:
    parties = by(read_table_rows(data_dir, "party_info"), "party_type", "party_id")
    cleaned = {
        key: re.sub("[ -]", "", row["association_no"] or "")
        for key, row in parties.items()
    }
    return {key: number.upper().removeprefix("PL") for key, number in cleaned.items()}


def _load_registry_responses(data_dir: str) -> dict[str, tuple[str, dict | None]]:
    cached = by(stated("registry_cache_load", data_dir), "nip")
    lookup_results = by(registry_lookup_results(data_dir), "nip")
    return {
        nip: (route, cached[nip] if route == "CACHED" else lookup_results.get(nip))
        for nip, route in select_columns(
            stated("registry_cache_split", data_dir), "nip", "route"
        )
    }


def registry_cache_upsert(data_dir: str) -> list[tuple]:
    cached = stated("registry_cache_load", data_dir)
    entries = {entry["nip"]: (*list(entry.values())[:-1], "KEPT") for entry in cached}
    for nip, (route, response) in _load_registry_responses(data_dir).items():
        if route != "CACHED" and response:
            entries[nip] = (
                *response.values(),
                "REPLACED" if nip in entries else "ADDED",
            )
    return list(entries.values())


def registry_sync(data_dir: str) -> list[tuple]:
    nips = _load_nips(data_dir)
    responses = _load_registry_responses(data_dir)
    rows = []
    for identity in stated("party_property_pivot", data_dir):
        party = (identity["party_type"], identity["party_id"])
        route, response = responses.get(nips[party], (None, None))
        if (
            identity["has_gap"]
            and response
            and (response["status"] or "").upper() == "FOUND"
        ):
            origin = "CACHE" if route == "CACHED" else "LOOKUP"
            rows += [
                (
                    identity["company"],
                    *party,
                    code.upper(),
                    response[code],
                    nips[party],
                    origin,
                )
                for code in ("regon", "krs")
                if strip_to_none(response[code]) and not strip_to_none(identity[code])
            ]
    return rows


def registry_gap_outcomes(data_dir: str) -> list[tuple]:
    nips = _load_nips(data_dir)
    responses = _load_registry_responses(data_dir)
    updates = {row[:4]: row[4] for row in registry_sync(data_dir)}
    rows = []
    for pivoted in stated("party_property_pivot", data_dir):
        *identity, regon, krs, has_gap = pivoted.values()
        if has_gap and (nip := nips[*identity[1:]]) in responses:
            route, response = responses[nip]
            origin = response and ("CACHE" if route == "CACHED" else "LOOKUP")
            new_values = [updates.get((*identity, code)) for code in ("REGON", "KRS")]
            is_complete = all(
                strip_to_none(old) or new for old, new in zip((regon, krs), new_values)
            )
            outcomes = {
                "NOT_FOUND": "NOT_FOUND",
                "FOUND": "COMPLETE" if is_complete else "INCOMPLETE",
            }
            outcome = response and outcomes.get(
                (response["status"] or "").upper(), "ERROR"
            )
            rows.append(
                (
                    *identity,
                    nip,
                    regon,
                    krs,
                    origin,
                    *new_values,
                    outcome or "UNANSWERED",
                )
            )
    return rows


def registry_write_back(data_dir: str) -> list[tuple]:
    rows = []
    for company, party_type, party_id, code, value, *_ in registry_sync(data_dir):
        fields = {
            "COMPANY": company,
            "IDENTITY": party_id,
            "PARTY_TYPE": party_type.title(),
        }
        rows.append(
            (
                company,
                party_type,
                party_id,
                code,
                attr(**fields, CODE=code, VALUE=value),
            )
        )
    return rows


def registry_sync_summary(data_dir: str) -> list[tuple]:
    responses = _load_registry_responses(data_dir).values()
    lookup_counts = Counter(
        response and response["status"]
        for route, response in responses
        if route != "CACHED"
    )
    update_counts = Counter(row[3] for row in registry_sync(data_dir))
    outcome_counts = (
        lookup_counts[status] for status in ("FOUND", "NOT_FOUND", "ERROR", None)
    )
    totals = (
        len(responses),
        len(responses) - lookup_counts.total(),
        lookup_counts.total(),
    )
    return [(*totals, *outcome_counts, update_counts["REGON"], update_counts["KRS"])]


def registry_property_conflicts(data_dir: str) -> list[tuple]:
    nips = _load_nips(data_dir)
    results = by(registry_lookup_results(data_dir), "nip")
    rows = []
    for row in read_table_rows(data_dir, "party_properties"):
        party = (row["party_type"], row["party_id"])
        code = row["prop_code"]
        result = results.get(nips.get(party))
        if code in ("REGON", "KRS") and result and result["status"] == "FOUND":
            stored_value = strip_to_none(row["prop_value"])
            registry_value = result[code.lower()]
            if stored_value and registry_value and stored_value != registry_value:
                rows.append(
                    (
                        row["company"],
                        *party,
                        code,
                        nips[party],
                        stored_value,
                        registry_value,
                    )
                )
    return rows


def nightly_checks_run(data_dir: str) -> list[tuple]:
    sql_queries = (
        "rates_export",
        "tax_number_report",
        "whitelist_index_build",
        "catalog_desc_fix",
    )
    results = {name: stated(name, data_dir) for name in sql_queries}
    results["registry_sync"] = registry_sync(data_dir)
    results["whitelist_payment_check"] = checked_payments(data_dir)
    return [
        (name, date(2025, 10, 27), len(rows), "DONE") for name, rows in results.items()
    ]
