-- uses: tax_core_digits
SELECT party_type, party_id, country_code, core,
       if(CASE country_code
              WHEN 'SK' THEN core::BIGINT % 11 = 0
              WHEN 'FR' THEN core[1:2]::INT = (12 + 3 * (core[3:]::BIGINT % 97)) % 97
              ELSE core[9:10]::INT IN ((97 - core[1:8]::BIGINT % 97) % 97,
                                       (97 - core[1:9]::BIGINT % 97) % 97)
          END, 'Y', 'N') AS checksum_ok
FROM tax_core_digits
WHERE country_code IN ('SK', 'FR', 'BE')
