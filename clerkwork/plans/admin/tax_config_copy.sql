-- uses: erp_fields
WITH lines AS (
    SELECT objid, objversion, install_id, f['CONFIG_TYPE_ID'] AS type_id, f['CONFIG_ID'] AS config,
           try_cast(regexp_extract(f['SEQ_NO'], '^[+-]?\d+$') AS BIGINT) AS seq_no,
           f['COMPANY_ID'] AS company_id, f['ID'] AS id
    FROM erp_fields
    WHERE source_table = 'tax_config_det'
), matched AS (
    SELECT l.objid, l.objversion, l.install_id, l.company_id, l.id AS old_id,
           count(m.objid) AS matches, any_value(m.id) AS model_id
    FROM lines l
    LEFT JOIN (FROM lines WHERE company_id = 'COMP') m USING (install_id, type_id, config, seq_no)
    WHERE l.company_id <> 'COMP'
    GROUP BY ALL
)
SELECT objid, objversion, install_id, company_id, old_id, if(matches = 1, model_id, NULL) AS new_id,
       CASE matches WHEN 0 THEN 'NO_MATCH' WHEN 1 THEN 'COPY' ELSE 'AMBIGUOUS' END AS outcome,
       if(matches = 1, concat('ID', chr(31), model_id, chr(30)), NULL) AS attr
FROM matched
