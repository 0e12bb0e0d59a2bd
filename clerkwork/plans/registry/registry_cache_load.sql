WITH lines AS (
    SELECT line_id, json_extract_string(
        if(json_valid(line_text), line_text, '{}'),
        ['Nip', 'Status', 'Regon', 'Krs', 'Name', 'ErrorMessage', 'CheckedAt']) AS f
    FROM tool_files
    WHERE file_kind = 'cache'
)
SELECT f[1] AS nip, f[2] AS status, f[3] AS regon, f[4] AS krs, f[5] AS firm_name,
       f[6] AS error_message, try_strptime(f[7], '%Y-%m-%dT%H:%M:%S') AS checked_at,
       checked_at >= TIMESTAMP '2025-09-27' AS fresh
FROM lines
WHERE nip IS NOT NULL AND strftime(checked_at, '%Y-%m-%dT%H:%M:%S') = f[7]
QUALIFY row_number() OVER (PARTITION BY nip ORDER BY checked_at DESC, line_id DESC) = 1
