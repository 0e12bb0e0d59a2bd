-- uses: usable_rate_fetches
WITH entries AS (
    SELECT fetch_id, table_id, valid_from, generate_subscripts(rates, 1)::INT AS entry_no,
           unnest(rates) AS entry
    FROM usable_rate_fetches
), typed AS (
    SELECT *, json_extract_string(entry, '$.code') AS currency_code,
           try_cast(json_extract_string(entry, '$.mid') AS DECIMAL(34, 22)) AS mid,
           try_cast(json_extract_string(entry, '$.bid') AS DECIMAL(34, 22)) AS bid,
           try_cast(json_extract_string(entry, '$.ask') AS DECIMAL(34, 22)) AS ask
    FROM entries
)
SELECT fetch_id, entry_no, table_id, currency_code, valid_from,
       round(coalesce(mid, (coalesce(bid, 0) + coalesce(ask, 0)) * 0.5), 8)::DECIMAL(18, 8)
           AS currency_rate,
       if(currency_code IN ('JPY', 'HUF', 'ISK'), 100, 1) AS conv_factor,
       mid IS NOT NULL OR bid IS NOT NULL AND ask IS NOT NULL AS complete
FROM typed
WHERE regexp_full_match(currency_code, '[A-Z]{3}')
