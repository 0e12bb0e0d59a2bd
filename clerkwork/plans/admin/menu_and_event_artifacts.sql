-- uses: erp_fields
WITH events AS (FROM erp_fields WHERE source_table = 'fnd_event' AND f['EVENT_TYPE_DB'] = 'CUSTOM')
SELECT m.install_id, m.f['WINDOW'] AS application_object, 'CUSTOM_MENU' AS type_db,
       t.f['TITLE'] AS title, m.f['MENU_ID'] AS object_name, 'TRUE' AS approved,
       'TRUE' AS published, NULL::VARCHAR AS info, m.f['PO_ID'] AS po_id
FROM erp_fields m
JOIN erp_fields t ON t.install_id = m.install_id AND t.f['MENU_ID'] = m.f['MENU_ID']
WHERE m.source_table = 'custom_menu' AND t.source_table = 'custom_menu_text'
  AND t.f['LANGUAGE_CODE'] = 'en'
UNION
SELECT install_id, f['EVENT_LU_NAME'], 'CUSTOM_EVENT', NULL, f['EVENT_ID'], f['EVENT_ENABLE'],
       f['EVENT_ENABLE'], f['EVENT_DESCRIPTION'], NULL
FROM events
UNION
SELECT a.install_id, a.f['EVENT_LU_NAME'], 'CUSTOM_EVENT_ACTION', a.f['FND_EVENT_ACTION_TYPE'],
       a.f['EVENT_ID'], a.f['ACTION_ENABLE'], a.f['ACTION_ENABLE'], a.f['DESCRIPTION'], NULL
FROM erp_fields a
JOIN events e ON e.install_id = a.install_id AND e.f['EVENT_ID'] = a.f['EVENT_ID']
             AND e.f['EVENT_LU_NAME'] = a.f['EVENT_LU_NAME']
WHERE a.source_table = 'fnd_event_action'
UNION
SELECT install_id, f['CATEGORY_DESCRIPTION'], 'QUICK_REPORT', f['DESCRIPTION'],
       f['QUICK_REPORT_ID'], 'TRUE', 'TRUE', f['COMMENTS'], f['PO_ID']
FROM erp_fields
WHERE source_table = 'quick_report'
