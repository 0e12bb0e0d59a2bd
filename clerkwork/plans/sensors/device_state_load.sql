-- uses: device_rules_load, saved_state_entries
WITH rules AS (
    SELECT *, upper(device_key) IN (SELECT state_key FROM saved_state_entries) AS has_own
    FROM device_rules_load
    WHERE verdict = 'OK'
), claims AS (
    SELECT *, CASE WHEN has_own THEN upper(device_key)
                   WHEN line_id = min(line_id) OVER (PARTITION BY upper(object_id), has_own)
                       THEN upper(object_id) END AS claimed_key
    FROM rules
)
SELECT device_key,
       CASE WHEN has_own THEN 'OWN' WHEN state_key IS NULL THEN 'NEW' ELSE 'LEGACY' END AS origin,
       last_value, coalesce(retry_qty, 0) AS retry_qty, coalesce(alert_open, false) AS alert_open
FROM claims LEFT JOIN saved_state_entries ON state_key = claimed_key
