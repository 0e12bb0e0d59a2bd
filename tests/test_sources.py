from __future__ import annotations

import json
from datetime import date

import pytest

from clerkwork import Store, Tables
from clerkwork.plans.admin import roles
from clerkwork.plans.invoices.authorization import awaiting_list
from clerkwork.plans.orders.drafts import build_mailing_lists
from clerkwork.plans.registry.sync import identities
from clerkwork.plans.sensors import devices
from clerkwork.plans.whitelist.imports import import_lists
from clerkwork.sources import erp, files
from clerkwork.sources.schemas import SCHEMAS
from clerkwork.sources.tables import InputError
from tests.support import assert_rows


def test_sample_tables_match_declared_schemas(spark, small_data):
    Tables(spark, small_data).check(*SCHEMAS)


def test_input_validation_reports_all_errors_at_once(spark, tmp_path):
    orders = spark.createDataFrame(
        [(1, "v", "s")], ["order_no", "vendor_no", "objstate"]
    )
    with pytest.raises(
        InputError, match="order_no should be string.*run_tag.*missing.*erp_rows"
    ):
        Tables(spark, str(tmp_path), purchase_orders=orders).check(
            "purchase_orders", "erp_rows"
        )


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = [f"line {number}" for number in range(400)]
    (tmp_path / "a.csv").write_text("\n".join(lines[:100]))
    (tmp_path / "b.csv").write_text("\r\n".join(lines[100:]))
    lines_df = files.read_tool_files(session, "states", str(tmp_path))
    assert_rows(lines_df.select("line_id", "line_text"), enumerate(lines, 1))


def test_reads_rules_from_devices_section_and_missing_state_file_as_empty(
    spark, tmp_path, caplog
):
    path = tmp_path / "watcher.conf"
    path.write_text("retries=5\n [Devices]\nDoor,M1,S1,http://a.example,BINARY,1\n")
    rules = files.read_tool_files(spark, "devices", str(path))
    states = files.read_tool_files(spark, "states", str(tmp_path / "none.csv"))
    assert_rows(rules.select("line_id"), [(3,)])
    assert "settings" in caplog.text and "retries" not in caplog.text
    restored = devices.restore_device_states(
        devices.rules_of(rules), devices.load_saved_states(states)
    )
    assert_rows(restored.select("device_key", "origin"), [("M1::Door", "NEW")])


@pytest.mark.parametrize("kind", ["devices", "invoice_status"])
def test_nonexistent_path_raises_input_error(spark, tmp_path, kind):
    with pytest.raises(InputError, match=kind):
        files.read_tool_files(spark, kind, str(tmp_path / "typo"))


@pytest.mark.parametrize("indent", [None, 2])
def test_large_whitelist_document_is_read_in_chunks(spark, tmp_path, indent):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "150000")
    active = [f"{n:0128x}" for n in range(2500)]
    exempt = ['a,"b",]}', ":", ",null,", f"{7:0128x}"]
    masks = [f"XX{bank}YYYYXXXXXXXXXXXX" for bank in (99999999, 11111111, 55555555)]
    document = {
        "maskiRachunkiWirtualne": masks[2:],
        "skrotyPodatnikowCzynnych": [*active, None, "\t"],
        "other": {"skrotyPodatnikowCzynnych": ["x", "y", "z"], "a,": ",b"},
        "skrotyPodatnikowZwolnionych": exempt,
        "maski": masks[:2],
        "naglowek": {
            "liczbaTransformacji": "5000",
            "dataGenerowaniaDanych": "20251022",
        },
    }
    text = json.dumps(document, indent=indent)
    input_dir = tmp_path / "published"
    input_dir.mkdir()
    (input_dir / "20251023.json").write_text(text, "utf-8-sig" if indent else "utf-8")
    # Synthetic examples of corrupt downloads.
    corrupt_texts = [
        text[:900],
        text + ",",
        text + text,
        text.replace(f'{active[9]}",', '"'),
        "",
    ]
    for day, content in enumerate(corrupt_texts, 1):
        (input_dir / f"2025110{day}.json").write_text(content)

    store, day = Store(session, str(tmp_path / "index")), date(2025, 10, 23)
    import_lists(store, str(input_dir))
    (input_dir / "20251023.json").write_text(text[:-1])
    index = import_lists(store, str(input_dir))
    expected_hashes = [
        (day, digest, digest in active, digest in exempt)
        for digest in {*active, *exempt}
    ]
    assert index.documents.count() > 5
    assert_rows(index.hashes, expected_hashes)
    assert_rows(index.masks, [(day, mask, n) for n, mask in enumerate(masks, 1)])
    assert_rows(index.days, [(day, 5000)])
    assert_rows(store.read("misdated"), [(day, "20251022")])
    rejected_dates = [day, *(date(2025, 11, n) for n in range(1, 6))]
    assert_rows(store.read("refused").select("list_date"), zip(rejected_dates))


def test_identical_rows_from_different_installations_have_distinct_objids(spark):
    views = {"user_role": spark.createDataFrame([("ann", "R1")], ["identity", "role"])}
    erp_rows = erp.build_erp_rows("one", views).union(erp.build_erp_rows("two", views))
    assert erp_rows.select("objid").distinct().count() == 2


def test_native_erp_tables_convert_to_valid_plan_inputs(spark):
    def make_erp_df(columns: str, *rows: tuple):
        return spark.createDataFrame(list(rows), columns.upper().split())

    party_key = "party_type_db identity"
    parties = erp.build_party_info(
        erp.union_party_masters(
            make_erp_df("customer_id name", (7, "Buyer")),
            make_erp_df("supplier_id name", ("7", "Seller")),
        ),
        make_erp_df(
            f"{party_key} party_type company", ("CUSTOMER", "7", "Customer", "K1")
        ),
        make_erp_df(
            f"{party_key} name value", ("SUPPLIER", "7", "PO_MAIL", "a@x.example")
        ),
    )
    properties = make_erp_df(
        f"{party_key} company code value", ("CUSTOMER", "7", "K1", "KRS", "1")
    )
    properties = erp.build_party_properties(properties)
    invoices = erp.build_supplier_invoices(
        make_erp_df("company invoice_id identity", ("K1", 5, "7")),
        make_erp_df("company invoice_id message_id", ("K1", 5, "AWAITAUTH")),
        make_erp_df(
            "company invoice_id authorizer objstate", ("K1", 5, "ANN", "Unacknowledged")
        ),
    )
    erp_rows = erp.build_erp_rows(
        "test", {"user_role": make_erp_df("identity perm_set", ("ann", "R1"))}
    )
    inputs = {
        "party_info": parties,
        "party_properties": properties,
        "supplier_invoices": invoices,
    }
    Tables(spark, erp_rows=erp_rows, **inputs).check("erp_rows", *inputs)

    assert_rows(build_mailing_lists(parties), [("7", "a@x.example", ["a@x.example"])])
    assert_rows(
        identities(parties, properties).select("party_name", "krs"), [("Buyer", "1")]
    )
    assert_rows(awaiting_list(invoices, parties).select("provider_name"), [("Seller",)])
    grants = roles.resolve_grants(roles.extract_grant_rows(erp_rows))
    assert_rows(grants, [("test", "ann", "R1", "IDENTITY", "PERM_SET")])
