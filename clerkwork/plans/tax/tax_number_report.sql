-- uses: tax_verdicts
SELECT party_id, party_name, party_type, country_code, association_no AS raw_association_no,
       if(core IS NULL, 'NOT_VAT_LIKE', 'VAT_CHECKSUM_FAIL') AS validation_status,
       CASE WHEN core IS NULL THEN 'Missing expected format for country'
            WHEN country_code = 'PL' THEN 'PL NIP: checksum fail'
            WHEN country_code = 'DE' THEN 'DE USt-IdNr: checksum fail'
            WHEN country_code = 'SK' THEN 'SK VAT: not divisible by 11'
            WHEN country_code = 'SE' THEN 'SE VAT: Luhn fail'
            WHEN country_code = 'FR' THEN 'FR VAT: key mismatch'
            WHEN country_code = 'NL' THEN 'NL VAT: 11-proef fail'
            WHEN country_code IN ('GB', 'XI') THEN 'UK VAT: checksum fail'
            ELSE country_code || ' VAT: checksum fail' END AS validation_detail
FROM tax_verdicts JOIN party_info USING (party_type, party_id)
WHERE has_rule AND NOT dropped AND party_id NOT LIKE 'P%' AND checksum_ok IS DISTINCT FROM 'Y'
