-- uses: erp_fields, menu_and_event_artifacts
WITH owners(lu_type, owner_table, type_db) AS (
    VALUES ('CUSTOM_FIELD', 'custom_fields_tab', 'CUSTOM_FIELD'),
           ('INFO_CARD', 'custom_info_cards_tab', 'INFORMATION_CARD'),
           ('CUSTOM_LU', 'custom_lus', 'CUSTOM_LU_ATTRIBUTE')
)
FROM menu_and_event_artifacts
UNION
SELECT install_id, f['LU'], if(source_table = 'custom_lus', 'CUSTOM_LU', 'CUSTOM_ENUMERATION'),
       NULL, if(source_table = 'custom_lus', f['PACKAGE_NAME'], f['LU']), f['USED_DB'],
       f['PUBLISHED_DB'], NULL, NULL
FROM erp_fields
WHERE source_table IN ('custom_lus', 'custom_enumerations')
UNION
SELECT a.install_id, a.f['LU'], type_db, a.f['PROMPT'], a.f['ATTRIBUTE_NAME'], a.f['USED_DB'],
       a.f['PUBLISHED_DB'], a.f['NOTE'], if(lu_type = 'CUSTOM_LU', NULL, o.f['PO_ID'])
FROM erp_fields a
JOIN owners ON lu_type = a.f['LU_TYPE']
JOIN erp_fields o ON o.install_id = a.install_id AND o.source_table = owner_table
                 AND o.f['LU'] = a.f['LU'] AND o.f['LU_TYPE'] = lu_type
WHERE a.source_table = 'custom_field_attributes'
