"""Declared schemas for all input tables."""

SCHEMAS = {
    "party_info": """
        party_id string, party_type string, party_name string, association_no string,
        country string, country_db string, eori_no string, companies array<string>,
        comm_methods array<struct<comm_name: string, comm_value: string>>""",
    "party_properties": """
        party_id string, party_type string, company string, prop_code string,
        prop_value string""",
    "payment_items": """
        objid string, company string, proposal_id bigint, proposal_item_no int,
        supplier_id string, address_id string, tax_id_number string, check_date date,
        currency string, amount decimal(18,2), objversion string""",
    "whitelist_files": "file_id bigint, list_date date, body string",
    "registry_calls": """
        call_id bigint, lookup_id bigint, client_name string, called_at timestamp, nip string,
        report_ord int, fault string, body string""",
    "rate_tables": """
        fetch_id bigint, table_id string, fetched_at timestamp, http_status int, body string""",
    "tool_files": "line_id bigint, file_kind string, file_name string, line_text string",
    "sensor_readings": """
        reading_id bigint, device_key string, polled_at timestamp, received_at timestamp,
        http_status int, body string""",
    "supplier_invoices": """
        objid string, company string, invoice_id bigint, supplier_id string, invoice_no string,
        gross_dom_amount decimal(18,2), invoice_recipient string, arrived_at timestamp,
        message_id string, auth_steps array<struct<authorizer: string, objstate: string>>""",
    "purchase_orders": """
        order_no string, vendor_no string, objstate string, language_code string,
        run_tag string""",
    "sales_catalog": """
        objid string, contract string, catalog_no string, catalog_desc string,
        objversion string""",
    "erp_rows": """
        objid string, install_id string, source_table string, attr string, objversion string""",
    "src_parties": """
        identity bigint, party_type_db string, name string, association_no string, country string,
        country_db string, eori_no string""",
    "src_invoices": """
        objid string, company string, invoice_id bigint, identity bigint, invoice_no string,
        gross_dom_amount decimal(18,2), invoice_recipient string, arrived_at timestamp""",
    "src_details": """
        detail_id bigint, detail_kind string, owner_id bigint, party_type_db string, company string,
        name string, value string, message_id string, authorizer string, objstate string""",
    "src_setup": """
        row_id bigint, install_id string, source_table string, objversion string, lu string,
        client_value string, config_type_id string, config_id string, company_id string,
        seq_no int, id string""",
}

# Field names of the documents in whitelist_files, as defined by the tax office.
HEADER = "naglowek"
STATED_DATE = "dataGenerowaniaDanych"
HASH_ROUNDS = "liczbaTransformacji"
ACTIVE_HASHES = "skrotyPodatnikowCzynnych"
EXEMPT_HASHES = "skrotyPodatnikowZwolnionych"
MASK_ARRAYS = ("maski", "maskiRachunkowWirtualnych", "maskiRachunkiWirtualne")
LIST_ARRAYS = (ACTIVE_HASHES, EXEMPT_HASHES, *MASK_ARRAYS)
LIST_DOCUMENT = f"""struct<
    {HEADER}: struct<{STATED_DATE}: string, {HASH_ROUNDS}: string>,
    {", ".join(f"{name}: array<string>" for name in LIST_ARRAYS)}>"""
