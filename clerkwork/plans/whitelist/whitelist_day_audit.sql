-- uses: whitelist_index_build, whitelist_masks
WITH documents AS (
    SELECT DISTINCT file_id, list_date,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS body
    FROM whitelist_files
), headers AS (
    SELECT list_date, body IS NOT NULL AS readable,
           nullif(trim(json_extract_string(body, '$.naglowek.dataGenerowaniaDanych'),
                       E' \t\n\f\r' || chr(11)), '') AS stated,
           try_cast(regexp_extract(json_extract_string(body, '$.naglowek.liczbaTransformacji'),
                                   '^\s*(\+?[0-9]+)\s*$', 1) AS INT) AS rounds
    FROM documents
), days AS (
    SELECT list_date AS day FROM whitelist_files UNION SELECT check_date FROM payment_items
), counts AS (
    SELECT day AS list_date, count(readable) AS documents,
           count(*) FILTER (NOT readable) AS unreadable,
           count(*) FILTER (readable AND stated IS NULL) AS undated,
           count(*) FILTER (stated <> strftime(day, '%Y%m%d')) AS misdated,
           count(DISTINCT rounds) FILTER (rounds > 0) AS round_values,
           (SELECT count(*) FROM whitelist_index_build WHERE list_date = day) AS hashes,
           (SELECT count(*) FROM whitelist_masks WHERE list_date = day) AS masks,
           (SELECT count(*) FROM payment_items WHERE check_date = day) AS payments
    FROM days LEFT JOIN headers ON day = list_date
    GROUP BY day
)
SELECT *, CASE WHEN documents = 0 THEN 'MISSING' WHEN hashes = 0 THEN 'EMPTY'
               WHEN misdated > 0 THEN 'WRONG_DATE' WHEN round_values > 1 THEN 'MIXED_ROUNDS'
               WHEN unreadable > 0 THEN 'DAMAGED' ELSE 'OK' END AS finding
FROM counts
