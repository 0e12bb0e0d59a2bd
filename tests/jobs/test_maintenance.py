"""Tests for the jobs that update or export from copies of ERP tables."""

from __future__ import annotations

from pathlib import Path

from clerkwork import Tables
from clerkwork.plans.admin import enumerations
from clerkwork.plans.admin import jobs as admin
from clerkwork.plans.catalog.jobs import fix_descriptions
from clerkwork.plans.orders.drafts import MailSettings, MailTemplate
from clerkwork.plans.orders.jobs import draft_order_mails, write_order_mails
from tests.support import assert_rows, attr, make_tables


def erp_rows(*rows: tuple[str, str]) -> list[dict]:
    return [
        {
            "objid": str(n),
            "objversion": "1",
            "install_id": "test",
            "source_table": table,
            "attr": attr_string,
        }
        for n, (table, attr_string) in enumerate(rows)
    ]


def test_fix_descriptions_defaults_to_dry_run_and_is_idempotent(spark, store, odd_data):
    fix_descriptions(Tables(spark, odd_data), store)
    assert store.names() == ["changes"]
    fix_descriptions(Tables(spark, odd_data), store, apply=True)
    first_result = store.read("sales_catalog")
    changes = store.read("changes")
    cleaned = first_result.join(changes, "objid", "semi").select(
        "objid", "catalog_desc"
    )
    assert_rows(cleaned, changes.select("objid", "catalog_desc_clean"))
    fix_descriptions(Tables(spark, sales_catalog=first_result), store, apply=True)
    assert_rows(store.read("sales_catalog"), first_result)


def test_copy_roles_defaults_to_dry_run_and_is_idempotent(spark, store):
    grants = [("ann", "A"), ("ann", "B"), ("bob", "B"), ("cy", "A")]
    requests = [("ann", "bob"), ("cy", "bob"), ("ann", "ANN"), (None, "bob")]
    rows = erp_rows(
        *(("user_role", attr(IDENTITY=user, ROLE=role)) for user, role in grants),
        *(
            ("role_copy_request", attr(SRC_USER=src, DST_USER=dst))
            for src, dst in requests
        ),
    )
    tables = make_tables(spark, erp_rows=rows)
    admin.copy_roles(tables, store)
    assert store.names() == ["plan", "rejects"]
    assert_rows(
        store.read("rejects").select("refusal"), [("SAME_USER",), ("MISSING_USER",)]
    )
    for _ in range(2):
        admin.copy_roles(tables, store, apply=True)
        assert_rows(store.read("grants").drop("install_id"), [*grants, ("bob", "A")])
    admin.copy_roles(tables, store, pair=("test", "ann", "cy"))
    assert_rows(
        store.read("plan").select("role_name", "outcome"),
        [("A", "SKIP"), ("B", "GRANT")],
    )


def test_reports_installation_without_known_user_field(spark, store):
    rows = erp_rows(("user_role", attr(LOGIN="ann", ROLE="A")))
    admin.unify_grants(make_tables(spark, erp_rows=rows), store)
    report = store.read("unreadable_installations").first()
    assert (report.user_field, report.role_field) == (None, "ROLE")
    assert "USER_NAME" in report.user_fields_tried


def test_resequences_only_named_enumeration_and_is_idempotent(spark, store):
    values = [
        ("Size", "S", "1"),
        ("Size", None, "2"),
        ("Size", "L", "3"),
        ("Hue", "red", "9"),
    ]
    attr_strings = (
        attr(LU=lu, CLIENT_VALUE=client_value, SEQ_NO=seq_no)
        for lu, client_value, seq_no in values
    )
    rows = erp_rows(
        *(("custom_field_enum_values", attr_string) for attr_string in attr_strings)
    )
    admin.resequence_enumerations(make_tables(spark, erp_rows=rows), store, name="Size")
    resequenced = store.read("values")
    expected = [("L", 1), ("S", 2), (None, 3), ("red", 9)]
    assert_rows(resequenced.select("client_value", "seq_no"), expected)
    assert_rows(store.read("to_publish"), [("test", "Size")])
    assert_rows(
        enumerations.resequence(resequenced).where("changed").select("lu"), [("Hue",)]
    )


def test_copies_tax_line_ids_for_single_declaration(spark, store):
    lines = [("K1", "7", "1", "model"), ("K2", "7", "1", "a"), ("K2", "7", "2", "b")]
    lines += [("K1", "8", "1", "other"), ("K2", "8", "1", "c")]
    field_names = ("COMPANY_ID", "CONFIG_ID", "SEQ_NO", "ID")
    attr_strings = (
        attr(CONFIG_TYPE_ID="VAT", **dict(zip(field_names, line))) for line in lines
    )
    tables = make_tables(
        spark,
        erp_rows=erp_rows(
            *(("tax_config_det", attr_string) for attr_string in attr_strings)
        ),
    )
    admin.copy_tax_line_ids(tables, store, model_company="K1", declaration=("VAT", "7"))
    assert_rows(
        store.read("lines").select("id"), zip(["model", "model", "b", "other", "c"])
    )
    assert_rows(store.read("rejects").select("old_id", "outcome"), [("b", "NO_MATCH")])
    assert_rows(store.read("totals"), [(2, 1)])


def test_exports_artifacts_as_text_partitioned_by_installation(spark, store):
    rows = erp_rows(
        ("custom_menu", attr(MENU_ID="5", WINDOW="Okno")),
        ("custom_menu_text", attr(MENU_ID="5", TITLE="Wyślij", LANGUAGE_CODE="pl")),
    )
    for _ in range(2):
        admin.export_artifacts(make_tables(spark, erp_rows=rows), store, language="pl")
    (file,) = Path(store.root, "lines").rglob("*.txt")
    assert file.parent.name == "install_id=test"
    assert (
        file.read_text(encoding="utf-8") == "5;;Okno;CUSTOM_MENU;Wyślij;TRUE;TRUE;;\n"
    )


def test_mail_drafts_use_settings_and_are_not_duplicated_on_rerun(spark, store):
    orders = [("1", "Planned", "tag"), ("2", "Released", "tag"), ("3", "Planned", None)]
    run_tag_attr = attr(RESULT_KEY="4", PARAMETER_NAME="RUN_TAG", PARAMETER_VALUE="tag")
    tables = make_tables(
        spark,
        party_info=[],
        purchase_orders=[
            dict(zip(("order_no", "objstate", "run_tag"), o)) for o in orders
        ],
        erp_rows=erp_rows(
            ("archive_parameter", run_tag_attr),
            ("pdf_archive", attr(RESULT_KEY="4", PDF="UERG")),
        ),
    )
    templates = {"en": MailTemplate("No. {orderNo}", "{orderNo}.pdf", "Hello")}
    for _ in range(2):
        draft_order_mails(
            tables, store, MailSettings(("Planned",), "X", "us@x.example", templates)
        )
    expected_draft = (
        "1",
        None,
        ["us@x.example"],
        "en",
        "No. 1",
        "1.pdf",
        "Hello",
        "UERG",
    )
    assert_rows(store.read("outbox"), [expected_draft])
    skip_reasons = store.read("passed_over").drop("objstate")
    assert_rows(skip_reasons, [("2", "STATE_NOT_ALLOWED"), ("3", "NO_PDF")])


def test_writes_one_mail_file_per_order_and_skips_invalid_pdf_or_name(spark, store):
    run_tag_attr = attr(PARAMETER_NAME="RUN_TAG")
    archive = [
        row
        for key, pdf in enumerate(["UERG", "UER G"])
        for row in [
            (
                "archive_parameter",
                attr(RESULT_KEY=key, PARAMETER_VALUE=key) + run_tag_attr,
            ),
            ("pdf_archive", attr(RESULT_KEY=key, PDF=pdf)),
        ]
    ]
    tags_by_order = {"1": "0", "2": "0", "3": "1", "/../4": "0"}
    orders = [
        {"order_no": no, "objstate": "Released", "run_tag": tag}
        for no, tag in tags_by_order.items()
    ]
    tables = make_tables(
        spark, party_info=[], purchase_orders=orders, erp_rows=erp_rows(*archive)
    )
    for order_no, expected in [("2", "2"), (None, "12"), ("1", "12"), (None, "12")]:
        write_order_mails(tables, store, order_no=order_no)
        file_names = sorted(file.name for file in Path(store.root, "mail").iterdir())
        assert file_names == [f"Purchase_Order_{number}.eml" for number in expected]
    assert_rows(
        store.read("unwritten").drop("eml_name"),
        [("3", "BAD_PDF"), ("/../4", "BAD_NAME")],
    )
    message = store.read("messages").where("order_no = '1'").first()
    assert (
        Path(store.root, "mail", message.eml_name).read_bytes()
        == message.eml_text.encode()
    )

    orders[0]["language_code"] = "pl"
    tables = make_tables(
        spark, party_info=[], purchase_orders=orders, erp_rows=erp_rows(*archive)
    )
    write_order_mails(tables, store, order_no="1")
    file_names = sorted(file.name for file in Path(store.root, "mail").iterdir())
    assert file_names == ["Purchase_Order_2.eml", "Zamowienie_zakupu_nr_1.eml"]
