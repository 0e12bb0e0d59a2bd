-- uses: invoice_status_documents
SELECT objid, line_id, status, updated_at, count(*) OVER (PARTITION BY objid) AS documents
FROM invoice_status_documents
QUALIFY row_number() OVER (PARTITION BY objid ORDER BY updated_at DESC, line_id DESC) = 1
