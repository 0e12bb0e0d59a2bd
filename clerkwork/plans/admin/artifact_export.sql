-- uses: erp_fields, artifact_full_catalog, artifact_minimal_catalog
WITH with_view AS (SELECT install_id FROM erp_rows WHERE source_table = 'custom_objects_all'),
with_fields AS (SELECT install_id FROM erp_rows WHERE source_table = 'custom_fields_tab'),
artifacts AS (
    SELECT *, 'FULL' AS origin, NULL::VARCHAR AS package FROM artifact_full_catalog
    WHERE install_id NOT IN (FROM with_view) AND install_id IN (FROM with_fields)
    UNION ALL
    SELECT *, 'MINIMAL', NULL FROM artifact_minimal_catalog
    WHERE install_id NOT IN (FROM with_view) AND install_id NOT IN (FROM with_fields)
    UNION ALL
    SELECT install_id, f['APPLICATION_OBJECT'], f['TYPE'], f['TITLE'], f['NAME'], f['APPROVED'],
           f['PUBLISHED'], f['INFO'], f['PO_ID'], 'VIEW',
           (SELECT min(p.f['PACKAGE_NAME']) FROM erp_fields p
            WHERE p.source_table = 'package_item' AND p.install_id = v.install_id
              AND p.f['OBJKEY'] = v.f['OBJKEY'])
    FROM erp_fields v
    WHERE source_table = 'custom_objects_all'
)
SELECT install_id, origin,
       concat(object_name, ';',
              info.replace(E'\n', ' ').regexp_replace('[\r\t]', '', 'g').replace(';', ','), ';',
              application_object, ';', type_db, ';', title, ';', approved, ';', published, ';',
              po_id, ';', package) AS line_text
FROM artifacts
