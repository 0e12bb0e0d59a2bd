-- uses: alert_trace, reading_streaks, device_state_load, device_rules_load, saved_state_entries
WITH versions AS (
    SELECT upper(device_key) AS state_key, reading_value AS last_value, retry_qty, alert_open, n
    FROM alert_trace JOIN reading_streaks USING (reading_id, device_key)
    UNION ALL
    SELECT upper(device_key), last_value, retry_qty, alert_open, 0
    FROM device_state_load
    WHERE origin = 'LEGACY'
    UNION ALL
    SELECT *, 0 FROM saved_state_entries
    WHERE state_key NOT IN (
        SELECT upper(object_id) FROM device_state_load JOIN device_rules_load USING (device_key)
        WHERE origin = 'LEGACY')
)
SELECT * EXCLUDE (n) FROM versions QUALIFY n = max(n) OVER (PARTITION BY state_key)
