WITH typed AS (
    SELECT *, upper(trim(country_db, ' ')) AS country_code,
           upper(regexp_replace(association_no, '[^A-Za-z0-9]', '', 'g')) AS cleaned,
           if(starts_with(cleaned, country_code), cleaned[length(country_code) + 1:], cleaned)
               AS tax_number
    FROM party_info
)
SELECT party_type, party_id, party_name, companies, country_code, tax_number
FROM typed
WHERE country_code <> '' AND regexp_matches(tax_number, '^[0-9]{8}')
  AND tax_number[1:8] <> repeat(tax_number[1], 8)
