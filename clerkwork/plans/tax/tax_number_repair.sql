-- uses: tax_check_weighted
WITH valid AS (
    SELECT core AS suggestion, count(*) AS holders
    FROM tax_check_weighted
    WHERE country_code = 'PL' AND checksum_ok = 'Y'
    GROUP BY core
)
SELECT party_type, party_id, core, suggestion,
       if(hamming(core, suggestion) = 1, 'DIGIT', 'SWAP') AS slip, holders
FROM (FROM tax_check_weighted WHERE country_code = 'PL' AND checksum_ok = 'N')
JOIN valid ON damerau_levenshtein(core, suggestion) = 1
