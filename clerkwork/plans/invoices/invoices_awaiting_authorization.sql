-- uses: open_authorization_steps
SELECT invoice_id, party_name AS provider_name, invoice.invoice_no, invoice.objid,
       invoice.gross_dom_amount, invoice.invoice_recipient
FROM open_authorization_steps step
JOIN supplier_invoices head USING (invoice_id)
JOIN supplier_invoices invoice USING (invoice_id)
LEFT JOIN party_info ON party_type = 'SUPPLIER' AND party_id = step.supplier_id
WHERE head.message_id = 'AWAITAUTH'
