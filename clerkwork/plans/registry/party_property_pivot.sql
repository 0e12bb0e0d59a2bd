WITH identities AS (
    SELECT DISTINCT unnest(companies) AS company, party_type, party_id FROM party_info
)
SELECT company, party_type, party_id, r.prop_value AS regon, k.prop_value AS krs,
       regon IS NULL OR krs IS NULL AS has_gap
FROM identities
LEFT JOIN (FROM party_properties WHERE prop_code = 'REGON') r USING (company, party_type, party_id)
LEFT JOIN (FROM party_properties WHERE prop_code = 'KRS') k USING (company, party_type, party_id)
WHERE company IS NOT NULL
