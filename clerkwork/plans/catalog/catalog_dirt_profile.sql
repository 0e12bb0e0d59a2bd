WITH flags AS (
    SELECT contract, catalog_desc,
           regexp_matches(catalog_desc, '^[ \t-\r]|[ \t-\r]$') AS at_edge,
           regexp_matches(catalog_desc, '[\t-\r]') AS has_control,
           regexp_matches(catalog_desc, '[\x{A0}\x{2007}\x{202F}]') AS has_no_break,
           regexp_matches(catalog_desc, '[\x{200B}-\x{200D}\x{FEFF}]') AS has_zero_width
    FROM sales_catalog
)
SELECT contract, count(*) AS part_count, count(*) - count(catalog_desc) AS missing,
       count(*) FILTER (at_edge) AS edge_space, count(*) FILTER (has_control) AS control,
       count(*) FILTER (has_no_break) AS no_break, count(*) FILTER (has_zero_width) AS zero_width,
       count(*) FILTER (at_edge OR has_control OR has_no_break OR has_zero_width) AS dirty,
       count(*) FILTER (regexp_matches(catalog_desc, '[\v\f]')) AS stays_dirty
FROM flags
GROUP BY contract
