-- uses: open_authorization_steps, invoice_status_latest
WITH sides AS (
    SELECT objid, gross_dom_amount AS erp_amount, amount AS service_amount, status,
           company IS NOT NULL AS in_erp,
           objid IN (SELECT objid FROM open_authorization_steps WHERE message_id = 'AWAITAUTH')
               AS waits
    FROM supplier_invoices FULL JOIN invoice_status_latest USING (objid)
), findings AS (
    SELECT *, 'UNKNOWN_INVOICE' AS finding FROM sides WHERE NOT in_erp
    UNION ALL SELECT *, 'NEVER_SENT' FROM sides WHERE waits AND status IS NULL
    UNION ALL SELECT *, 'NOT_AUTHORIZED_YET' FROM sides WHERE waits AND status = 'accepted'
    UNION ALL SELECT *, 'STALE_REQUEST' FROM sides WHERE in_erp AND NOT waits AND status = 'pending'
    UNION ALL SELECT *, 'AMOUNT_DIFFERS' FROM sides WHERE erp_amount <> service_amount
)
SELECT objid, finding, erp_amount, service_amount FROM findings
