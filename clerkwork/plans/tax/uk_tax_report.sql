WITH typed AS (
    SELECT *, upper(regexp_replace(association_no, '[^A-Za-z0-9]', '', 'g')) AS cleaned,
           if(regexp_full_match(cleaned, '[0-9]{8,9}|[0-9]{12}'), 'GB' || cleaned, cleaned)
               AS number
    FROM party_info
    WHERE country = 'UNITED KINGDOM'
), sums AS (
    SELECT *, CASE WHEN regexp_matches(number, '^GB[0-9]{9}') THEN list_sum(list_transform(
               [8, 7, 6, 5, 4, 3, 2, 10, 1], lambda w, i: w * number[i + 2]::INT)) END AS s
    FROM typed
    WHERE cleaned <> '' AND (cleaned LIKE 'GB%' OR NOT regexp_matches(cleaned, '^[A-Z]{2}'))
)
SELECT party_id, party_name, party_type, country, association_no AS raw_association_no,
       number AS normalized_association_no,
       if(s IS NULL, 'NOT_VAT_LIKE', 'VAT_CHECKSUM_FAIL') AS uk_vat_validation,
       'Y' AS needs_attention
FROM sums
WHERE s IS NULL OR s % 97 <> 0 AND (s + 55) % 97 <> 0
