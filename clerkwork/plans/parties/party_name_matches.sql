WITH named AS (
    SELECT party_type || ':' || party_id AS party, upper(trim(country_db, ' ')) AS country_code,
           lower(regexp_replace(party_name, '[^\pL\p{Nd}]', '', 'g')) AS spelling
    FROM party_info
    WHERE country_code <> ''
), trigrams AS (
    SELECT DISTINCT party, country_code, substr(spelling, start, 3) AS trigram
    FROM (SELECT *, unnest(range(1, length(spelling) - 1)) AS start FROM named)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY party) AS size FROM trigrams
)
SELECT a.party AS party_a, b.party AS party_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (country_code, trigram)
WHERE a.party < b.party
GROUP BY a.party, b.party, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
