-- uses: tax_number_normalize, tax_check_weighted, tax_check_modulus, tax_check_doubling
SELECT n.*, c.checksum_ok,
       n.country_code IN ('PL', 'GB', 'XI', 'DE', 'SK', 'IT', 'DK', 'FI', 'SE', 'FR', 'NL', 'BE')
           AS has_rule
FROM tax_number_normalize n
LEFT JOIN (
    FROM tax_check_weighted UNION ALL FROM tax_check_modulus UNION ALL FROM tax_check_doubling
) c USING (party_type, party_id)
