-- uses: open_authorization_steps, invoice_status_documents
WITH requests AS (
    SELECT DISTINCT objid, authorizer AS issuer, party_name AS provider_name,
           invoice_no AS invoice_number, gross_dom_amount::VARCHAR AS amount
    FROM open_authorization_steps
    LEFT JOIN party_info ON party_type = 'SUPPLIER' AND party_id = supplier_id
    WHERE message_id = 'AWAITAUTH' AND authorizer IS NOT NULL
      AND objid NOT IN (SELECT objid FROM invoice_status_documents)
)
SELECT *, to_json(requests)::VARCHAR AS request_body FROM requests
