-- uses: erp_fields
SELECT objid, install_id, f['LU'] AS lu, f['CLIENT_VALUE'] AS client_value,
       try_cast(regexp_extract(f['SEQ_NO'], '^[+-]?\d+$') AS INT) AS old_seq_no,
       (row_number() OVER (PARTITION BY install_id, lu
                           ORDER BY client_value NULLS LAST, objid))::INT AS new_seq_no,
       old_seq_no IS DISTINCT FROM new_seq_no AS changed
FROM erp_fields
WHERE source_table = 'custom_field_enum_values' AND lu IS NOT NULL
