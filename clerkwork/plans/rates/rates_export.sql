-- uses: usable_rate_fetches, rates_parse
SELECT table_id, currency_code, valid_from, currency_rate, conv_factor
FROM rates_parse
WHERE fetch_id IN (
    SELECT last(fetch_id ORDER BY fetched_at, fetch_id) FROM usable_rate_fetches GROUP BY table_id
)
