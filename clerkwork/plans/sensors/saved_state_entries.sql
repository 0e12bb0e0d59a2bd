WITH lines AS (
    SELECT line_id, list_transform(string_split(line_text, ','),
                                   lambda field: trim(field, E' \t\n\f\r' || chr(11))) AS f
    FROM tool_files
    WHERE file_kind = 'states'
)
SELECT upper(f[1]) AS state_key,
       if(isfinite(try_cast(f[2] AS DOUBLE)), try_cast(f[2] AS DOUBLE), NULL) AS last_value,
       coalesce(try_cast(regexp_extract(f[3], '^[+-]?\d+$') AS INT), 0) AS retry_qty,
       coalesce(regexp_full_match(f[4], '\+?0*1'), false) AS alert_open
FROM lines
WHERE len(f) >= 3 AND NOT regexp_matches(f[1], '^[#;]')
QUALIFY line_id = max(line_id) OVER (PARTITION BY state_key)
