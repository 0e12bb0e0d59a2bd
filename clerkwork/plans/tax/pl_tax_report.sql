WITH typed AS (
    SELECT *, upper(regexp_replace(association_no, '[^A-Za-z0-9]', '', 'g')) AS cleaned,
           if(regexp_full_match(cleaned, '[0-9]{10}'), 'PL' || cleaned, cleaned) AS number
    FROM party_info
    WHERE country IN ('POLAND', 'POLSKA') AND party_id NOT LIKE 'P%'
)
SELECT party_id, party_name, party_type, country, association_no AS raw_association_no,
       number AS normalized_association_no,
       CASE WHEN NOT regexp_matches(number, '^PL[0-9]{10}') THEN 'NOT_VAT_LIKE'
            WHEN number[12]::INT <> list_sum(list_transform(
                [6, 5, 7, 2, 3, 4, 5, 6, 7], lambda w, i: w * number[i + 2]::INT)) % 11
                THEN 'VAT_CHECKSUM_FAIL' END AS pl_vat_validation,
       'Y' AS needs_attention
FROM typed
WHERE cleaned <> '' AND (cleaned LIKE 'PL%' OR NOT regexp_matches(cleaned, '^[A-Z]{2}'))
  AND pl_vat_validation IS NOT NULL
