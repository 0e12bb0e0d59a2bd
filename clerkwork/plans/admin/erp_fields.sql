-- The rows of erp_rows with their non-empty fields as the map f.
SELECT objid, objversion, install_id, source_table,
       map_from_entries(list_transform(
           list_filter(string_split(attr, chr(30)),
                       lambda pair: split_part(pair, chr(31), 2) <> ''),
           lambda pair: {'k': split_part(pair, chr(31), 1), 'v': split_part(pair, chr(31), 2)}
       )) AS f
FROM erp_rows
