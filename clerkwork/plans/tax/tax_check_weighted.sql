-- uses: tax_core_digits
WITH weights(country_code, w) AS (
    VALUES ('PL', [6, 5, 7, 2, 3, 4, 5, 6, 7]), ('GB', [8, 7, 6, 5, 4, 3, 2, 10, 1]),
           ('XI', [8, 7, 6, 5, 4, 3, 2, 10, 1]), ('DK', [2, 7, 6, 5, 4, 3, 2, 1]),
           ('FI', [7, 9, 10, 5, 8, 4, 2, 1]), ('NL', [9, 8, 7, 6, 5, 4, 3, 2, -1])
), sums AS (
    SELECT *, list_sum(list_transform(w, lambda weight, i: weight * d[i])) AS s
    FROM tax_core_digits JOIN weights USING (country_code)
)
SELECT party_type, party_id, country_code, core,
       if(CASE WHEN country_code = 'PL' THEN s % 11 = d[10]
               WHEN country_code IN ('GB', 'XI') THEN s % 97 = 0 OR (s + 55) % 97 = 0
               ELSE s % 11 = 0 END, 'Y', 'N') AS checksum_ok
FROM sums
