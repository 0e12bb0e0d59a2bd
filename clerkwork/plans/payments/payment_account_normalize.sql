SELECT objid, nullif(regexp_replace(tax_id_number, '[^0-9]', '', 'g'), '') AS nip,
       CASE WHEN length(regexp_replace(address_id, '[^0-9]', '', 'g')) = 26
            THEN regexp_replace(address_id, '[^0-9]', '', 'g') END AS account,
       CASE WHEN party_id IS NULL THEN 'UNKNOWN_SUPPLIER'
            WHEN country IS DISTINCT FROM 'POLAND' THEN 'NOT_POLISH'
            WHEN nip IS NULL THEN 'NO_TAX_ID'
            WHEN account IS NULL THEN 'NO_ACCOUNT'
            ELSE 'READY' END AS readiness
FROM payment_items LEFT JOIN party_info ON party_type = 'SUPPLIER' AND party_id = supplier_id
