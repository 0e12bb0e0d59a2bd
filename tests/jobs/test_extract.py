from __future__ import annotations

from clerkwork import Tables
from clerkwork.plans.extract.jobs import build_source_tables
from tests.support import assert_rows, attr, table


def test_encodes_arbitrary_setup_tables_and_quarantines_invalid_rows(spark, store):
    columns = (
        "detail_id",
        "detail_kind",
        "owner_id",
        "party_type_db",
        "company",
        "message_id",
    )
    details = [
        (1, "INVOICING", 7, "SUPPLIER", "K1", None),
        *[(2, "CONTACT", 7, "supplier", None, None)] * 2,
        (3, "HEAD", 5, None, "K1", None),
        (4, "HEAD", 5, None, "K1", "AWAITAUTH"),
        (5, "STEP", 7, "SUPPLIER", None, None),
    ]
    roles = [
        ("a", "user_role", 1, "v", "ann", None),
        ("a", "user_role", 2, "v", "b\x1eob", "R"),
    ]
    role_columns = [
        "install_id",
        "source_table",
        "row_id",
        "objversion",
        "identity",
        "role",
    ]
    setup_row = {
        "install_id": "a",
        "source_table": "tax",
        "row_id": 1,
        "objversion": "v",
        "seq_no": 10,
    }
    tables = Tables(
        spark,
        src_parties=table(
            spark, "src_parties", [{"identity": 7, "party_type_db": "SUPPLIER"}]
        ),
        src_invoices=table(spark, "src_invoices", [{"company": "K1", "invoice_id": 5}]),
        src_details=table(
            spark, "src_details", [dict(zip(columns, row)) for row in details]
        ),
        src_setup=table(spark, "src_setup", [setup_row, setup_row]),
        roles=spark.createDataFrame(roles, role_columns),
    )
    for _ in range(2):
        build_source_tables(tables, store, ["src_setup", "roles"])

    outputs = {
        name: store.read(name)
        for name in ("party_info", "supplier_invoices", "erp_rows")
    }
    Tables(spark, **outputs).check(*outputs)
    assert_rows(
        outputs["party_info"].select("companies", "comm_methods"), [(["K1"], [])]
    )
    assert_rows(
        outputs["supplier_invoices"].select("message_id", "auth_steps"), [(None, [])]
    )
    encoded = [("a/tax/1", attr(SEQ_NO="10")), ("a/user_role/1", attr(IDENTITY="ann"))]
    assert_rows(outputs["erp_rows"].select("objid", "attr"), encoded)
    assert_rows(store.read("unencodable").select("objid"), [("a/user_role/2",)])
    assert_rows(store.read("orphans").select("detail_id"), [(2,), (5,)])


def test_separate_master_tables_produce_same_parties_as_combined_table(
    spark, store, small_data
):
    parties = Tables(spark, small_data)["src_parties"]
    master_tables = {
        party_type: parties.where(f"party_type_db = upper('{party_type}')")
        .withColumnRenamed("identity", f"{party_type}_id")
        .drop("party_type_db")
        for party_type in ("customer", "supplier")
    }
    build_source_tables(Tables(spark, small_data), store)
    expected = {name: store.read(name) for name in ("party_info", "orphans")}
    build_source_tables(
        Tables(spark, small_data, **master_tables),
        store,
        master_tables=list(master_tables),
    )
    for name, expected_df in expected.items():
        assert_rows(store.read(name), expected_df)
