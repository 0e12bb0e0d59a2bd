WITH details AS (SELECT DISTINCT * FROM src_details)
SELECT 'party_info' AS table_name, party_type_db AS party_type, identity::TEXT AS party_id,
       NULL::TEXT AS objid, name AS party_name, association_no, country, country_db, eori_no,
       (SELECT coalesce(list_sort(list(DISTINCT d.company)), []) FROM details d
        WHERE detail_kind = 'INVOICING' AND d.party_type_db = p.party_type_db
          AND owner_id = identity AND d.company IS NOT NULL) AS companies,
       (SELECT coalesce(list({comm_name: d.name, comm_value: d.value} ORDER BY detail_id), [])
        FROM details d
        WHERE detail_kind = 'CONTACT' AND d.party_type_db = p.party_type_db
          AND owner_id = identity) AS comm_methods
FROM (SELECT DISTINCT * FROM src_parties) p
UNION ALL BY NAME
SELECT 'supplier_invoices' AS table_name, objid, company, invoice_id,
       identity::TEXT AS supplier_id, invoice_no, gross_dom_amount, invoice_recipient, arrived_at,
       (SELECT first(d.message_id ORDER BY detail_id) FROM details d
        WHERE detail_kind = 'HEAD' AND d.company = i.company AND owner_id = invoice_id) AS message_id,
       (SELECT coalesce(list({authorizer: authorizer, objstate: objstate} ORDER BY detail_id), [])
        FROM details d
        WHERE detail_kind = 'STEP' AND d.company = i.company AND owner_id = invoice_id) AS auth_steps
FROM src_invoices i
UNION ALL BY NAME
SELECT DISTINCT 'erp_rows' AS table_name, concat_ws('/', install_id, source_table, row_id) AS objid,
       install_id, source_table,
       concat('LU' || chr(31) || lu || chr(30),
              'CLIENT_VALUE' || chr(31) || client_value || chr(30),
              'CONFIG_TYPE_ID' || chr(31) || config_type_id || chr(30),
              'CONFIG_ID' || chr(31) || config_id || chr(30),
              'COMPANY_ID' || chr(31) || company_id || chr(30),
              'SEQ_NO' || chr(31) || seq_no || chr(30),
              'ID' || chr(31) || id || chr(30)) AS attr,
       objversion
FROM src_setup
WHERE NOT regexp_matches(concat(install_id, source_table, objversion, lu, client_value,
                                config_type_id, config_id, company_id, id), '[\x1e\x1f]')
