-- uses: menu_and_event_artifacts
SELECT DISTINCT * REPLACE (if(type_db = 'CUSTOM_MENU', NULL, po_id) AS po_id)
FROM menu_and_event_artifacts
