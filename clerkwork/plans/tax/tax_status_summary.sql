-- uses: tax_verdicts
WITH counts AS (
    SELECT country_code, party_type,
           CASE WHEN dropped THEN 'DROPPED'
                WHEN has_rule AND core IS NULL THEN 'NOT_VAT_LIKE'
                WHEN checksum_ok = 'N' THEN 'VAT_CHECKSUM_FAIL'
                WHEN has_rule THEN 'VAT_' || if(country_code = 'XI', 'GB', country_code) || '_OK'
                WHEN regexp_full_match(normalized, '[A-Z]{2}[A-Z0-9]{2,}') THEN 'FORMAT_ONLY'
                ELSE 'NOT_VAT_LIKE' END AS validation_status,
           count(*) AS parties
    FROM tax_verdicts
    GROUP BY ALL
)
SELECT *, parties / sum(parties) OVER (PARTITION BY country_code, party_type) AS share
FROM counts
