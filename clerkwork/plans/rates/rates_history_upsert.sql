-- uses: usable_rate_fetches, rates_parse
SELECT table_id, currency_code, valid_from,
       last(currency_rate ORDER BY fetched_at, fetch_id, entry_no) AS currency_rate, conv_factor,
       last(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id,
       count(DISTINCT currency_rate)::INT AS versions
FROM rates_parse JOIN (SELECT fetch_id, fetched_at FROM usable_rate_fetches) USING (fetch_id)
WHERE complete AND valid_from IS NOT NULL
GROUP BY table_id, currency_code, valid_from, conv_factor
