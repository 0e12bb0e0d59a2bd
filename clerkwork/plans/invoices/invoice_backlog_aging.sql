-- uses: open_authorization_steps
WITH waiting AS (
    SELECT DISTINCT objid, company, authorizer, gross_dom_amount,
           timezone('UTC', arrived_at) AS arrived, DATE '2025-11-01' - arrived::DATE AS age
    FROM open_authorization_steps
    WHERE message_id = 'AWAITAUTH' AND authorizer IS NOT NULL
)
SELECT company, authorizer,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' ELSE 'over 30' END AS age_band,
       count(*) AS invoices, sum(coalesce(gross_dom_amount, 0))::DECIMAL(28, 2) AS total_amount,
       min(arrived) AS oldest_at
FROM waiting
GROUP BY ALL
