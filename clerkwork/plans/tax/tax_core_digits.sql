-- uses: tax_number_normalize
SELECT party_type, party_id, country_code, core,
       list_transform(string_split(core, ''), lambda c: c::INT) AS d
FROM tax_number_normalize
WHERE core IS NOT NULL
