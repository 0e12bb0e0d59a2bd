-- uses: tax_core_digits, tax_verdicts
SELECT party_type, party_id, country_code, core, checksum_ok AS report_ok,
       if(CASE country_code
              WHEN 'IT' THEN 0 = list_sum(list_transform(
                  d, lambda x, i: if(i % 2 = 1, x, if(x > 4, 2 * x - 9, 2 * x)))) % 10
              WHEN 'BE' THEN core[9:10]::INT = 97 - core[1:8]::BIGINT % 97
          END, 'Y', 'N') AS standard_ok
FROM tax_core_digits JOIN tax_verdicts USING (party_type, party_id, country_code, core)
WHERE country_code IN ('IT', 'BE') AND report_ok <> standard_ok
