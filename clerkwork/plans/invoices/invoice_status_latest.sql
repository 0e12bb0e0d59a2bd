-- uses: invoice_status_documents
SELECT * EXCLUDE (line_id)
FROM invoice_status_documents
QUALIFY row_number() OVER (PARTITION BY objid ORDER BY updated_at DESC, line_id DESC) = 1
