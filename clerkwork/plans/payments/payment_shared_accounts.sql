-- uses: payment_account_normalize
SELECT account, count(DISTINCT nip) AS tax_ids, count(*) AS item_count, max(check_date) AS last_date
FROM payment_account_normalize JOIN payment_items USING (objid)
WHERE nip IS NOT NULL AND account IS NOT NULL
GROUP BY account
HAVING tax_ids > 1
