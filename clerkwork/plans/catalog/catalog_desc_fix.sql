SELECT objid, objversion, contract, catalog_no, catalog_desc,
       nullif(catalog_desc.regexp_replace('[\t\n\r\x{A0}\x{2007}\x{202F}]', ' ', 'g')
                          .regexp_replace('[\x{200B}-\x{200D}\x{FEFF}"]', '', 'g')
                          .regexp_replace(' +', ' ', 'g')
                          .trim(' '), '') AS catalog_desc_clean,
       concat('CATALOG_DESC', chr(31), catalog_desc_clean, chr(30)) AS attr
FROM sales_catalog
WHERE regexp_matches(catalog_desc, '^ | $|[\t-\r\x{A0}\x{2007}\x{202F}\x{200B}-\x{200D}\x{FEFF}]')
