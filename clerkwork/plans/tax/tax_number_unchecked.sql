WITH typed AS (
    SELECT *, nullif(upper(trim(country_db, ' ')), '') AS country_code,
           upper(regexp_replace(association_no, '[^A-Za-z0-9]', '', 'g')) AS cleaned
    FROM party_info
)
SELECT party_type, party_id, country_code, association_no,
       CASE WHEN coalesce(association_no, '') = '' THEN 'NO_NUMBER'
            WHEN country_code IS NULL THEN 'NO_COUNTRY'
            WHEN cleaned = '' THEN 'NOTHING_LEFT'
            WHEN regexp_matches(cleaned, '^[A-Z]{2}') AND cleaned[1:2] <> country_code
                THEN 'PREFIX_MISMATCH'
            WHEN country_code NOT IN
                ('PL', 'GB', 'XI', 'DE', 'SK', 'IT', 'DK', 'FI', 'SE', 'FR', 'NL', 'BE')
                THEN 'OTHER_COUNTRY'
            WHEN party_id LIKE 'P%' THEN 'PRIVATE_ID' END AS reason
FROM typed
WHERE reason IS NOT NULL
