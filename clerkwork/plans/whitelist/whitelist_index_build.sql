-- uses: whitelist_entries
WITH days AS (
    SELECT list_date, greatest(1, max(try_cast(regexp_extract(
               json_extract_string(if(json_valid(body), body, '{}'),
                                   '$.naglowek.liczbaTransformacji'),
               '^\s*(\+?[0-9]+)\s*$', 1) AS INT))) AS rounds
    FROM whitelist_files
    GROUP BY list_date
)
SELECT list_date, entry AS entry_hash, bool_or(array_no = 1) AS active,
       bool_or(array_no = 2) AS exempt, rounds
FROM whitelist_entries JOIN days USING (list_date)
WHERE array_no <= 2 AND entry <> ''
GROUP BY ALL
