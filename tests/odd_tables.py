"""Generate a full set of small input tables consisting mostly of edge cases.

All data, including the malformed text, is synthetic. The rows satisfy only the invariants that
the jobs rely on: required columns are non-null, and rows sharing an id are exact duplicates.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from clerkwork.sources.schemas import SCHEMAS
from tests.brute_force import compute_list_hash
from tests.support import make_arrow_table, attr, utc

VALID_NIPS = [
    "9574890682",
    "3960306202",
    "5252248481",
    "0000000000",
    "1111111111",
    "1234563218",
]
NUMBERS = {
    "PL": [
        *VALID_NIPS,
        "2914177763",
        "9574890683",
        "5974890682",
        "957489068",
        "95748906821",
    ],
    "GB": [
        "681740229",
        "804200335",
        "410710438",
        "681740229001",
        "12345678",
        "6817402291234",
    ],
    "XI": ["804200335", "410710438"],
    "DE": ["480929464", "772706273", "428637853"],
    "SK": ["4256049644", "6812730919"],
    "IT": ["48341712256", "32404436512", "00743110157"],
    "DK": ["76576165", "32229362"],
    "FI": ["81749872", "92622700"],
    "SE": ["224299547601", "235685052301", "224299547602"],
    "FR": ["88923563280", "75942701253"],
    "NL": ["220430822B01", "355287696b02", "220430822"],
    "BE": ["7175105737", "9411650823", "0000009700", "0000009797"],
    "US": ["123456789", "1"],
}
COUNTRY_NAMES = {"PL": ["POLAND"] * 4 + ["POLSKA", "Poland"], "GB": ["UNITED KINGDOM"]}
NAMES = [
    "Żółć Metal S.A.",
    "ŻÓŁĆ-METAL SA",
    "Żółć Metal S.A. II",
    "AB",
    "a.b.c",
    "ABC",
    "???",
]
NAMES += [
    "漢字工業株式会社",
    "漢字工業株式会社 2",
    "aaaa",
    "aaaaaa",
    "𐐨𐐩𐐪𐐫 Works",
    "𐐨𐐩𐐪𐐫 Work",
]
COMPANIES = [
    None,
    [],
    [None],
    ["COMP"],
    ["COMP", "K1", "COMP", None],
    ["K1", "K2"],
    ["K2", ""],
]

DAYS = [date(2025, 10, day) for day in (23, 24, 25, 26, 27, 28)]
ROUNDS = dict(zip(DAYS, [3, 1, 40, 1, 1, 2]))
ACCOUNTS = [
    f"{n}1{bank}{n:016d}"
    for bank in ("10201026", "10209999", "24900005")
    for n in (1, 2)
]
MASKS = [
    "XX10201026YYYYXXXXXXXXXXXX",
    "XX1020YYYYXXXXXXXXXXXXXXXY",
    "99XXXXXXXX0000000000000000",
    "XX102XXXXXYYYYYYYYYYYYYYYY",
]


def _generate_parties(rng: Random) -> list[dict]:
    rows = []
    for n in range(400):
        code = rng.choice(["PL"] * 8 + list(NUMBERS))
        tax_id = rng.choice(NUMBERS[code])
        raw_tax_ids = [tax_id] * 6 + [
            code + tax_id,
            f"{code.lower()} {tax_id[:3]}-{tax_id[3:]}",
            f"ZZ{tax_id}",
        ]
        raw_tax_ids += [
            f"{code}{tax_id}X",
            f"{tax_id}X",
            f"{tax_id}\n",
            f"{code}{code}{tax_id}",
            f"٣{tax_id}",
        ]
        contacts = [
            f"u{n}@x.example; U{n + 1}@X.example",
            f" u{n}@x.example\r\nb{n}@y,B{n}@Y\t",
        ]
        contacts += [
            None,
            " ",
            "ask by phone",
            f"\x0bv{n}@z",
            f"ż{n}@z Ż{n}@z",
            "shared@x.example",
        ]
        comm_methods = [
            {
                "comm_name": rng.choice(["PO_MAIL"] * 3 + ["po_mail", None]),
                "comm_value": value,
            }
            for value in rng.sample(contacts, rng.randrange(3))
        ]
        rows.append(
            {
                "party_id": f"{'PpSSS'[n // 2 % 5]}{n // 2}",
                "party_type": ["CUSTOMER", "SUPPLIER"][n % 2],
                "party_name": rng.choice(
                    [*NAMES, f'Firm "{n}" Trading Company Limited']
                ),
                "association_no": rng.choice(
                    [*raw_tax_ids, None, "", " ", "--/--", code]
                ),
                "country": rng.choice(
                    COUNTRY_NAMES.get(code, ["UNITED KINGDOM", "POLAND", None])
                ),
                "country_db": rng.choice(
                    [code] * 12 + [f" {code.lower()} ", None, "", "POL"]
                ),
                "eori_no": rng.choice(
                    [None, " \t", "PL123", " gb 1/2&3=~*_.-ż\n", "100%+\u00a0"]
                ),
                "companies": rng.choice(COMPANIES),
                "comm_methods": rng.choice(
                    [comm_methods, comm_methods, [*comm_methods, None], None]
                ),
            }
        )
    return rows


def _generate_properties(rng: Random, parties: list[dict]) -> list[dict]:
    party_keys = [(party["party_type"], party["party_id"]) for party in parties]
    values = [None, "", " ", "111", " 111 ", "0111", "222"]
    return [
        {
            "party_type": party_type,
            "party_id": party_id,
            "company": company,
            "prop_code": code,
        }
        | {"prop_value": rng.choice(values)}
        for party_type, party_id in [*party_keys, ("SUPPLIER", "nobody")]
        for company in ("COMP", "K1", "K9")
        for code in ("REGON", "KRS", "krs")
        if rng.random() < 0.4
    ]


def _generate_payments(rng: Random) -> list[dict]:
    rows = []
    for n in range(700):
        nip = rng.choice(VALID_NIPS[:3])
        account = rng.choice(ACCOUNTS)
        amounts = [None, "0.01", "-0.50", "100.50", "-12345.67", "9999999999999999.99"]
        amount = rng.choice(amounts)
        rows.append(
            {
                "objid": f"item{n}",
                "company": rng.choice(["COMP", "COMP", "K1"]),
                "proposal_id": rng.randrange(60),
                "proposal_item_no": n,
                "supplier_id": f"S{rng.randrange(200)}",
                "address_id": rng.choice(
                    [account] * 6 + [f"PL {account}", account[1:], "", None]
                ),
                "tax_id_number": rng.choice(
                    [nip] * 6 + [f"PL {nip}٣", "12", "n/a", None]
                ),
                "check_date": rng.choice(DAYS),
                "currency": rng.choice(
                    ["PLN", "EUR", "JPY", "USD", "eur", "CHF", None]
                ),
                "amount": amount and Decimal(amount),
                "objversion": "1",
            }
        )
    return rows


def _generate_whitelist_files(rng: Random) -> list[dict]:
    bodies = []
    for day in (*DAYS[:3], DAYS[5]):
        account_variants = [*ACCOUNTS, ""] + [
            "".join(
                digit if mask_char == "Y" else mask_char
                for mask_char, digit in zip(mask, account)
            )
            for mask in MASKS
            for account in ACCOUNTS
        ]
        account_variants = sorted(set(account_variants))
        hashes = [
            compute_list_hash(day, nip, v, ROUNDS[day])
            for nip in VALID_NIPS[:3]
            for v in account_variants
        ]
        listed_hashes = rng.sample(hashes, len(hashes) // 3)
        masks = rng.sample(MASKS, len(MASKS))
        documents = [
            {
                "naglowek": {
                    "liczbaTransformacji": str(ROUNDS[day] if ROUNDS[day] > 1 else -4)
                }
            },
            {
                "naglowek": {"liczbaTransformacji": "many"},
                "skrotyPodatnikowCzynnych": listed_hashes[:12],
            },
            {
                "skrotyPodatnikowZwolnionych": [
                    None,
                    " ",
                    *(f" {h}\t" for h in listed_hashes[8:]),
                ]
            },
            {
                "skrotyPodatnikowCzynnych": [hashes[0].upper()],
                "naglowek": None,
                "maski": None,
            },
            {
                "maskiRachunkiWirtualne": masks[:2],
                "maski": [None, "XX", f" {masks[2]} "],
            },
            {"maskiRachunkowWirtualnych": [masks[3], masks[0], masks[1].lower()]},
        ]
        truncated = json.dumps({"skrotyPodatnikowCzynnych": hashes})[:-1]
        malformed_bodies = [
            None,
            "",
            "<html>",
            truncated,
            truncated + "}}",
            f"[{truncated}}}]",
        ]
        bodies += [
            (day, body) for body in [*malformed_bodies, *map(json.dumps, documents)]
        ]
    bodies.append(
        (DAYS[4], json.dumps({"skrotyPodatnikowCzynnych": [" "], "maski": MASKS}))
    )
    return [
        {"file_id": n, "list_date": day, "body": body}
        for n, (day, body) in enumerate(bodies)
    ]


def _generate_registry_calls(rng: Random) -> list[dict]:
    registry_type_xml = (
        "<fiz_rodzajRejestruEwidencji_Nazwa>{}</fiz_rodzajRejestruEwidencji_Nazwa>"
    )
    bodies = [
        "<root><dane><Regon> 111 </Regon><Nazwa>A &amp; B</Nazwa></dane></root>",
        "<root><dane><regon14zn>222</regon14zn><Regon>1</Regon><KRS>0111</KRS></dane></root>",
        "<root><dane><Regon/><Regon9zn>3</Regon9zn><Krs>9</Krs></dane><dane/></root>",
        '<?xml version="1.0" encoding="utf-16"?><dane><Regon>2<b>2</b><!--x-->2</Regon></dane>',
        '\f<a xmlns:r="urn:x"><b><r:dane><r:nazwa><![CDATA[<Ż>]]></r:nazwa></r:dane></b></a>',
        "<root><Dane><Regon>5</Regon></Dane><lp_nazwa>At root</lp_nazwa><lp_krs>7</lp_krs></root>",
        "<dane><praw_krs>8</praw_krs><lp_numerWRejestrzeEwidencji>222</lp_numerWRejestrzeEwidencji>"
        + registry_type_xml.format("Krajowy rejestr przedsiębiorców")
        + "</dane>",
        "<dane><fiz_numerWRejestrzeEwidencji>6</fiz_numerWRejestrzeEwidencji>"
        + registry_type_xml.format("REJESTR PRZEDSIEBIORCOW")
        + "</dane>",
    ]
    bodies = (
        bodies[:2] * 4
        + bodies
        + [None, " \n", " Busy ", "<root><dane>", "1 < 2", "<a/><b/>"]
    )
    nips = [*VALID_NIPS[:5], *map(str, range(40))]
    rows = []
    for lookup_id in range(120):
        nip = rng.choice(nips)
        for report_ord in rng.sample([0, 0, 1, 1, 2, 3], rng.randrange(1, 5)):
            seconds = rng.choice(
                [0, 0.5, 1, 1.000001, 2, 60, 61, 3600, 3601, 3660, 9000]
            )
            rows.append(
                {
                    "call_id": 1000 - len(rows),
                    "lookup_id": lookup_id,
                    "client_name": rng.choice(["main"] * 8 + ["MAIN", "other"]),
                    "called_at": utc("2025-10-27 10:00") + timedelta(seconds=seconds),
                    "nip": nip,
                    "report_ord": report_ord,
                    "fault": rng.choice([None] * 12 + ["timeout", ""]),
                    "body": rng.choice(bodies),
                }
            )
    return rows


def _generate_rate_tables(rng: Random) -> list[dict]:
    quotes = [
        '"mid":4.25',
        '"mid":2.5E-4',
        '"mid":0.123456785',
        '"mid":1',
        '"mid":0.99999999',
    ]
    quotes += [
        '"bid":4.0',
        '"mid":null,"bid":1.00000001,"ask":1.00000002',
        '"ask":null',
    ]
    codes = [
        '"EUR"',
        '"EUR"',
        '"JPY"',
        '"USD"',
        '"HUF"',
        '"IDR"',
        '"PLN"',
        '"eur"',
        '"EUR\\n"',
    ]
    dates = [
        '"2025-10-24"',
        '"2025-10-26"',
        '"2025-10-27"',
        '"2025-02-30"',
        '"2025-10"',
        "null",
    ]
    rows = []
    for fetch_id in range(90):
        entries = [
            f'{{"code":{code},{rng.choice(quotes)}}}' for code in rng.sample(codes, 6)
        ]
        entries.insert(1, rng.choice(["null", "{}"]))
        body = (
            f'[{{"effectiveDate":{rng.choice(dates)},"rates":[{",".join(entries)}]}}]'
        )
        malformed_bodies = [
            None,
            "[]",
            '[{"rates":[]}]',
            body[:-1],
            body[1:-1],
            body + "x",
        ]
        rows.append(
            {
                "fetch_id": fetch_id,
                "table_id": rng.choice("ABC"),
                "fetched_at": utc("2025-10-20") + timedelta(days=rng.randrange(8)),
                "http_status": rng.choice([200] * 8 + [299, 300, None]),
                "body": rng.choice([body] * 12 + malformed_bodies),
            }
        )
    return rows


RULE_LINES = [
    "Heat,M1,S1,http://a.example,THRESHOLD:UP,60",
    'Flow , m1 , S1 , http://b.example , threshold:down , 6.5e0 ,"Stop ""{name}"", {value}!",x',
    'Door,M1,S2,http://c.example,BINARY,01,a"b,c"d {value',
    '{value}ś,M2,,http://d.example,THRESHOLD:UP,-.5,"{name} is\x1e\x1e open, unclosed',
    'Heat,M3,S2,http://e.example,THRESHOLD:UP,60.,""',
    "Idle,M3,S2,http://f.example,BINARY,0",
    "Heat,M4,S2,http://g.example,THRESHOLD:UP,60",
    "Heat,M5,S2,http://h.example,THRESHOLD:UP,60",
    "Spare,M6,S2,http://i.example,BINARY,1",
    "HEAT,m1,S9,http://j.example,BINARY,1",
    *(
        f"Bad,M7,S1,u,THRESHOLD:UP,{limit}"
        for limit in ("NaN", "1e999", "1d", '"6,5"', "")
    ),
    *(
        "Bad,M7,S1,u,BINARY,1.0",
        "Bad,M7,S1,u,BINARY,2",
        "Bad,M7,S1,u,RANGE,1",
        'a,b,"c,d,e,f',
    ),
    *("", " \t", " # note", "; note"),
]
STATE_LINES = [
    "m1::heat,1,1,1",
    "M1::HEAT,70.0,4,0",
    " m1 , 5 , 9 ",
    "M2::{VALUE}Ś,n/a,many,yes",
    "M3::Heat,70,5,1,extra",
    "M4::Heat,70,-2,01",
    "M5::Heat,70,5,0",
    *("M5,1,1,1", "M6,,3,1", "gone::x,1e2,99999999999,2", "short,1", "#M3,1,1,1", ""),
]


def _generate_tool_files(rng: Random) -> list[dict]:
    lines = [("devices", line) for line in RULE_LINES] + [
        ("states", line) for line in STATE_LINES
    ]
    check_times = [
        "2025-09-27T00:00:00",
        "2025-09-26T23:59:59",
        "2025-02-30T00:00:00",
        None,
        "soon",
    ]
    cache_entries = [
        (VALID_NIPS[0], check_times[0]),
        (VALID_NIPS[1], check_times[1]),
        (VALID_NIPS[5], check_times[1]),
    ]
    cache_entries += [
        (rng.choice(["1", "2", "3", " 1", None]), rng.choice(check_times))
        for _ in range(40)
    ]
    for nip, checked_at in cache_entries:
        entry = {"Nip": nip, "Status": "found", "Regon": " 77", "CheckedAt": checked_at}
        text = json.dumps(entry | {"Krs": rng.choice([None, "", "88"])})
        lines += [
            ("cache", text),
            ("cache", rng.choice([text[:-1], "[]", "", f"[{text}]"])),
        ]
    timestamps = [
        f"2025-{month}-0{day} 10:00:00" for month in ("09", "10") for day in (1, 2, 3)
    ] * 3
    timestamps += [
        None,
        "0000-00-00 00:00:00",
        "2025-09-31 10:00:00",
        "2025-09-01T10:00:00",
    ]
    for _ in range(300):
        document = {
            "provider_name": rng.choice([None, ' A "B" ']),
            "objid": rng.choice([None, *(f"inv{n}" for n in range(50, 160))]),
            "amount": rng.choice(
                [None, "10.005", "10", "-10.005", "10,01", "", 10.01, "1" * 20]
            ),
            "status": rng.choice(["pending", "accepted"] * 5 + ["ACCEPTED", None]),
            **{
                name: rng.choice(timestamps)
                for name in ("created_at", "accepted_at", "updated_at")
            },
        }
        text = json.dumps(document)
        lines += [
            ("invoice_status", rng.choice([text] * 9 + [text[:-1]]))
        ] * rng.choice([1, 1, 2])
    return [
        {"line_id": 3 * n, "file_kind": kind, "file_name": kind, "line_text": text}
        for n, (kind, text) in enumerate(lines)
    ]


def _generate_readings(rng: Random) -> list[dict]:
    heat_bodies = ["70", "v=70.00 C", "71", "60", "50"]
    bodies_by_device = {
        "M1::Heat": heat_bodies,
        "M1::FLOW": ["5", "5.", "6.5", "-0", "0"],
        "M1::Door": ["0", "-0", "1", "01"],
        "m2::{value}Ś": ["-.5", "0.25", "1234567"],
        **dict.fromkeys(["M3::Heat", "M4::Heat", "M5::Heat", "No::Rule"], heat_bodies),
    }
    malformed_bodies = [
        None,
        "",
        " warming up ",
        "NaN",
        "10-20",
        "41 or so.",
        "1.0",
        "2",
        "1e3",
        "12,5",
        "-.",
    ]
    rows = []
    for device_key, bodies in bodies_by_device.items():
        polled_at = utc("2025-10-24 22:00")
        body = bodies[0]
        status = 200
        for n in range(400 if device_key == "M1::Heat" else 110):
            polled_at += timedelta(seconds=rng.choice([0, 60.5, 300, 300, 2400]))
            if n > 8:
                body = rng.choice(bodies) if rng.random() < 0.2 else body
                if rng.random() < (0.04 if status == 200 else 0.3):
                    status = rng.choice([200, 200, 500, None])
            delay = timedelta(seconds=rng.choice([0] * 20 + [600, 600.5, 90_000]))
            rows.append(
                {
                    "reading_id": rng.getrandbits(40),
                    "device_key": rng.choice([device_key, device_key.lower()]),
                    "polled_at": polled_at,
                    "received_at": polled_at + delay,
                    "http_status": status,
                    "body": (
                        rng.choice(malformed_bodies)
                        if n > 8 and rng.random() < 0.05
                        else body
                    ),
                }
            )
    return rows


def _generate_invoices(rng: Random) -> list[dict]:
    states = ["Unacknowledged"] * 3 + ["Acknowledged", "unacknowledged", None]
    arrival_times = [
        "2025-10-25 00:00",
        "2025-10-24 23:59",
        "2025-10-02",
        "2025-10-01 23:00",
    ]
    rows = []
    for n in range(150):
        auth_steps = [
            {
                "authorizer": rng.choice(["ANN", "BOB", "", None]),
                "objstate": rng.choice(states),
            }
            for _ in range(rng.randrange(4))
        ]
        rows.append(
            {
                "objid": f"inv{n}",
                "company": f"K{n % 5}",
                "invoice_id": n // 5 if n < 100 else n,
                "supplier_id": f"S{rng.randrange(20)}",
                "invoice_no": f'F/"{n}"\\ż',
                "gross_dom_amount": rng.choice(
                    [None, *map(Decimal, ["10.01", "-0.50", "0.00"])]
                ),
                "invoice_recipient": rng.choice(["ANN", "BOB", None]),
                "arrived_at": utc(rng.choice([*arrival_times, "2025-11-05"])),
                "message_id": rng.choice(["AWAITAUTH"] * 3 + ["AUTHORIZED", None]),
                "auth_steps": rng.choice(
                    [auth_steps] * 4 + [[*auth_steps, None], None]
                ),
            }
        )
    return rows


def _generate_orders(rng: Random) -> list[dict]:
    return [
        {
            "order_no": rng.choice([f"Z{n}", f"$1{{orderNo}}\\{n}"]),
            "vendor_no": f"S{rng.randrange(220)}",
            "objstate": rng.choice(["Confirmed", "Released", "released", "Planned"]),
            "language_code": rng.choice(["pl", "PL", "en", "de", None]),
            "run_tag": rng.choice([None, "", *(f"tag{tag}" for tag in range(12))]),
        }
        for n in range(120)
    ]


def _generate_catalog(rng: Random) -> list[dict]:
    chars = [
        "a",
        "B",
        " ",
        " ",
        '"',
        *"\t\n\r\x0b\f\u00a0\u2007\u202f\u200b\u200d\ufeff",
    ]
    chars += ["a"] * 8 + [*"\u2028\u0085\u2003"]
    return [
        {
            "objid": f"part{n}",
            "contract": rng.choice(["S1", "S2"]),
            "catalog_no": f"{rng.choice('aZż')}{n}",
            "catalog_desc": (
                "".join(rng.choices(chars, k=rng.randrange(5))) if n % 30 else None
            ),
            "objversion": "1",
        }
        for n in range(900)
    ]


def _generate_erp_rows(rng: Random) -> list[dict]:
    names = ["A", "B", "a", "", None]
    texts = ["x;y\r\n\tz", " padded ", "ż", None]
    flags = ["TRUE", "FALSE", None]
    numbers = ["1", "2", "02", "10", "1.0", "x", None]
    users = ["ann", "ANN", "bob", "cy", "di", "ed", "flo", "hal", None]
    roles = [f"R{n}" for n in range(9)] + [None]
    lu_fields = {"LU": names, "USED_DB": flags, "PUBLISHED_DB": flags}
    lu_type_fields = {
        "LU": names,
        "LU_TYPE": ["CUSTOM_FIELD", "INFO_CARD", "CUSTOM_LU", None],
        "PO_ID": names,
    }
    event_fields = {"EVENT_LU_NAME": names, "EVENT_ID": names[:2]}
    fields_by_table = {
        "custom_objects_all": {
            "NAME": texts,
            "INFO": texts,
            "TYPE": names,
            "OBJKEY": names,
        },
        "package_item": {"OBJKEY": names, "PACKAGE_NAME": names},
        "custom_field_attributes": lu_fields
        | lu_type_fields
        | {"ATTRIBUTE_NAME": names, "NOTE": texts},
        "custom_fields_tab": lu_type_fields,
        "custom_info_cards_tab": lu_type_fields,
        "custom_lus": lu_fields | lu_type_fields | {"PACKAGE_NAME": names},
        "custom_enumerations": lu_fields,
        "custom_field_enum_values": {
            "LU": names,
            "CLIENT_VALUE": names + texts,
            "SEQ_NO": numbers,
        },
        "custom_menu": {"MENU_ID": names, "WINDOW": texts, "PO_ID": names},
        "custom_menu_text": {
            "MENU_ID": names,
            "TITLE": texts,
            "LANGUAGE_CODE": ["en", "EN", "pl"],
        },
        "fnd_event": event_fields
        | {"EVENT_ENABLE": flags, "EVENT_TYPE_DB": ["CUSTOM", "APP", None]},
        "fnd_event_action": event_fields
        | {"ACTION_ENABLE": flags, "DESCRIPTION": texts},
        "quick_report": {
            "CATEGORY_DESCRIPTION": names,
            "DESCRIPTION": names,
            "COMMENTS": texts,
        },
        "tax_config_det": {
            "CONFIG_TYPE_ID": ["VAT"] * 5 + [None],
            "CONFIG_ID": ["7"],
            "COMPANY_ID": ["COMP", "K1", "comp", None],
            "SEQ_NO": numbers,
            "ID": names,
        },
        "role_copy_request": {"SRC_USER": users, "DST_USER": users},
        "archive_parameter": {
            "RESULT_KEY": numbers,
            "PARAMETER_NAME": ["RUN_TAG"] * 3 + ["OTHER"],
            "PARAMETER_VALUE": [None, *(f"tag{tag}" for tag in range(10))],
        },
        "pdf_archive": {"RESULT_KEY": numbers, "PDF": [None, None, "UERG", "UERGMg=="]},
        "print_job_contents": {"RESULT_KEY": numbers, "PRINT_JOB_ID": numbers},
    }
    grant_fields_by_install = {
        "view": {"USER_NAME": users, "ROLE": roles},
        "full": {"IDENTITY": users, "USERNAME": users, "ROLE": [""], "PERM_SET": roles},
        "minimal/1": {
            "USER_ID": users,
            "PERMISSION_SET": [*roles, None],
            "ROLE_NAME": roles,
        },
        "007": {"LOGIN": users, "ROLE": roles},
    }
    missing_tables = {"view": [], "full": ["custom_objects_all"]}
    rows = []
    for install_id, grant_fields in grant_fields_by_install.items():
        for source_table, choices in (
            fields_by_table | {"user_role": grant_fields}
        ).items():
            if source_table in missing_tables.get(
                install_id, ["custom_objects_all", "custom_fields_tab"]
            ):
                continue
            for _ in range(
                12 if source_table in ("role_copy_request", "pdf_archive") else 25
            ):
                values = {
                    field: rng.choice(options) for field, options in choices.items()
                }
                row = {
                    "objid": f"row{len(rows)}",
                    "objversion": "1",
                    "install_id": install_id,
                }
                rows.append(
                    row | {"source_table": source_table, "attr": attr(**values)}
                )
    return rows


def _generate_extract_tables(rng: Random) -> dict[str, list[dict]]:
    def generate_rows(count: int, key_column: str, **choices) -> list[dict]:
        return [
            {key_column: n}
            | {name: rng.choice(options) for name, options in choices.items()}
            for n in range(count)
        ]

    party_types = ["CUSTOMER", "SUPPLIER", "supplier"]
    texts = [None, "", "a", "B", "ż"]
    details = generate_rows(
        400,
        "detail_id",
        detail_kind=["INVOICING", "CONTACT", "HEAD", "STEP", "note"],
        owner_id=[1] * 10 + list(range(25)),
        party_type_db=[*party_types, None],
        **dict.fromkeys(
            "company name value message_id authorizer objstate".split(), texts
        ),
    )
    setup = generate_rows(
        60,
        "row_id",
        install_id=["one", "two"],
        source_table=["custom_field_enum_values", "tax_config_det"],
        objversion=["1"],
        seq_no=[None, -1, 10],
        client_value=[*texts, "a\x1eb", "\x1f"],
        **dict.fromkeys(["lu", "company_id", "id"], texts),
    )
    invoices = generate_rows(
        40, "identity", company=["a", "B"], invoice_id=range(20), invoice_no=["F/1"]
    )
    return {
        "src_parties": generate_rows(
            20, "identity", party_type_db=party_types, name=NAMES, country_db=texts
        ),
        "src_invoices": [
            row | {"objid": f"i{n}", "arrived_at": utc("2025-10-24")}
            for n, row in enumerate(invoices)
        ],
        "src_details": details + details[:40],
        "src_setup": setup + setup[:9],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    parties = _generate_parties(rng)
    tables = {
        "party_info": parties,
        "party_properties": _generate_properties(rng, parties),
        "payment_items": _generate_payments(rng),
        "whitelist_files": add_duplicates(_generate_whitelist_files(rng)),
        "registry_calls": add_duplicates(_generate_registry_calls(rng)),
        "rate_tables": add_duplicates(_generate_rate_tables(rng)),
        "tool_files": _generate_tool_files(rng),
        "sensor_readings": add_duplicates(_generate_readings(rng)),
        "supplier_invoices": _generate_invoices(rng),
        "purchase_orders": _generate_orders(rng),
        "sales_catalog": _generate_catalog(rng),
        "erp_rows": _generate_erp_rows(rng),
    }
    tables |= _generate_extract_tables(Random(seed))
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rng.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )


def write_empty_tables(output_dir: Path) -> None:
    for name in SCHEMAS:
        pq.write_table(make_arrow_table(name, []), output_dir / f"{name}.parquet")
