WITH lines AS (
    SELECT line_id, if(json_valid(line_text), line_text, '{}') AS body
    FROM tool_files
    WHERE file_kind = 'invoice_status'
), fields AS (
    SELECT line_id,
           json_extract_string(body, ['objid', 'status', 'provider_name', 'invoice_number',
                                      'amount', 'currency']) AS f,
           list_transform(
               json_extract_string(body, ['created_at', 'accepted_at', 'updated_at']),
               lambda text: try_strptime(regexp_extract(text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                                         '%Y-%m-%d %H:%M:%S')) AS t
    FROM lines
)
SELECT line_id, f[1] AS objid, f[2] AS status, f[3] AS provider_name, f[4] AS invoice_number,
       try_cast(f[5] AS DECIMAL(18, 2)) AS amount, f[6] AS currency,
       t[1] AS created_at, t[2] AS accepted_at, t[3] AS updated_at
FROM fields
WHERE objid IS NOT NULL AND status IN ('pending', 'accepted') AND updated_at IS NOT NULL
