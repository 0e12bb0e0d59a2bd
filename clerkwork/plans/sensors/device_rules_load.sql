-- A character is within quotes if an odd number of quotes comes before it.
WITH lines AS (
    SELECT line_id, line_text FROM tool_files
    WHERE file_kind = 'devices' AND NOT regexp_matches(line_text, '^[ \t-\r]*([#;]|$)')
), characters AS (
    SELECT line_id, i, line_text[i] AS c, i > 1 AND line_text[i - 1] = '"' AS after_quote,
           len(regexp_extract_all(substr(line_text, 1, i - 1), '"')) % 2 = 1 AS quoted
    FROM (SELECT *, unnest(generate_series(1, length(line_text))) AS i FROM lines)
), split AS (
    SELECT line_id, list_transform(string_split(string_agg(
               CASE WHEN c = ',' AND NOT quoted THEN chr(1)
                    WHEN c = '"' AND (quoted OR NOT after_quote) THEN ''
                    ELSE c END, '' ORDER BY i), chr(1)),
               lambda field: trim(field, E' \t\n\f\r' || chr(11))) AS f
    FROM characters
    GROUP BY line_id
), checked AS (
    SELECT *, CASE WHEN len(f) < 6 THEN 'TOO_FEW_FIELDS'
                   WHEN upper(f[5]) NOT IN ('BINARY', 'THRESHOLD:UP', 'THRESHOLD:DOWN')
                       THEN 'BAD_TYPE'
                   WHEN upper(f[5]) = 'BINARY' AND NOT regexp_full_match(f[6], '[+-]?0+|\+?0*1')
                       THEN 'BAD_LIMIT'
                   WHEN contains(f[6], '_') OR isfinite(try_cast(f[6] AS DOUBLE)) IS NOT TRUE
                       THEN 'BAD_LIMIT' END AS problem
    FROM split
), judged AS (
    SELECT line_id, f, coalesce(problem, if(
               line_id = min(line_id) OVER (PARTITION BY problem, upper(f[2] || '::' || f[1])),
               'OK', 'DUPLICATE')) AS verdict
    FROM checked
)
SELECT line_id, verdict, r[2] || '::' || r[1] AS device_key, r[1] AS device_name,
       r[2] AS object_id, r[3] AS contract, r[4] AS url, upper(r[5]) AS alert_type,
       r[6]::DOUBLE AS limit_value, nullif(r[7], '') AS template
FROM (SELECT *, if(verdict = 'OK', f, NULL) AS r FROM judged)
