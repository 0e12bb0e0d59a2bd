-- uses: open_authorization_steps, invoice_status_latest
SELECT objid, company, invoice_id, count(*)::INT AS open_steps,
       CASE status WHEN 'accepted' THEN 'AUTHORIZE' WHEN 'pending' THEN 'WAIT'
                   ELSE 'NOT_SENT' END AS outcome,
       if(status = 'accepted', accepted_at, NULL) AS accepted_at
FROM open_authorization_steps LEFT JOIN invoice_status_latest USING (objid)
WHERE message_id = 'AWAITAUTH'
GROUP BY ALL
