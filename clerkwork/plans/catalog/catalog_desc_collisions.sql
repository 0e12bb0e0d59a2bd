-- uses: catalog_desc_fix
SELECT c.contract, if(fix.objid IS NULL, c.catalog_desc, catalog_desc_clean) AS final_desc,
       count(*) AS part_count, count(DISTINCT c.catalog_desc) AS spellings,
       min(c.catalog_no) AS first_catalog_no, max(c.catalog_no) AS last_catalog_no
FROM sales_catalog c LEFT JOIN catalog_desc_fix fix ON fix.objid = c.objid
WHERE final_desc <> ''
GROUP BY ALL
HAVING spellings > 1
