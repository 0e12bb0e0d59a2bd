-- uses: whitelist_entries
SELECT list_date, entry AS mask,
       (row_number() OVER (PARTITION BY list_date ORDER BY min([file_id, array_no, entry_no])))::INT
           AS mask_ord
FROM whitelist_entries
WHERE array_no > 2 AND regexp_full_match(entry, '[0-9XY]{26}')
GROUP BY list_date, entry
