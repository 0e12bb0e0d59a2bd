WITH downloads AS (
    SELECT DISTINCT fetch_id, table_id, fetched_at, if(json_valid(body), body, '[]') AS body
    FROM rate_tables
    WHERE http_status BETWEEN 200 AND 299
)
SELECT fetch_id, table_id, fetched_at,
       try_cast(regexp_extract(json_extract_string(body, '$[0].effectiveDate'),
                               '^\d{4}-\d\d-\d\d$') AS DATE) AS valid_from,
       json_extract(body, '$[0].rates[*]') AS rates
FROM downloads
WHERE len(rates) > 0
