WITH shapes(country_code, shape, core_length, anything_after) AS (
    VALUES ('GB', '[0-9]{9}|[0-9]{12}', 9, false), ('XI', '[0-9]{9}|[0-9]{12}', 9, false),
           ('PL', '[0-9]{10}', 10, true), ('SK', '[0-9]{10}', 10, true),
           ('BE', '[0-9]{10}', 10, false), ('DE', '[0-9]{9}', 9, true),
           ('IT', '[0-9]{11}', 11, true), ('FR', '[0-9]{11}', 11, false),
           ('DK', '[0-9]{8}', 8, true), ('FI', '[0-9]{8}', 8, true),
           ('SE', '[0-9]{10}01', 10, false), ('NL', '[0-9]{9}B[0-9]{2}', 9, false)
), typed AS (
    SELECT party_type, party_id,
           nullif(upper(trim(country_db, ' ')), '') AS country_code,
           nullif(upper(regexp_replace(association_no, '[^A-Za-z0-9]', '', 'g')), '') AS cleaned
    FROM party_info
    WHERE association_no <> ''
), screened AS (
    SELECT *, country_code IS NOT NULL AND (
               cleaned IS NULL
               OR regexp_matches(cleaned, '^[A-Z]{2}') AND cleaned[1:2] <> country_code
           ) AS dropped
    FROM typed
), prefixed AS (
    SELECT *, CASE WHEN dropped THEN NULL
                   WHEN regexp_full_match(cleaned, shape) THEN country_code || cleaned
                   WHEN country_code IN ('GB', 'XI') AND regexp_full_match(cleaned, '[0-9]{8}')
                       THEN country_code || cleaned
                   ELSE cleaned END AS normalized
    FROM screened LEFT JOIN shapes USING (country_code)
)
SELECT party_type, party_id, country_code, cleaned, dropped, normalized,
       CASE WHEN regexp_full_match(
           normalized, country_code || '(' || shape || ')' || if(anything_after, '.*', '')
       ) THEN substr(normalized, 3, core_length) END AS core
FROM prefixed
