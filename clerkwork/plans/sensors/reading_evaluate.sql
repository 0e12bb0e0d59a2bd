-- uses: device_rules_load, reading_extract
SELECT DISTINCT reading_id, rule.device_key, timezone('UTC', polled_at) AS polled_at,
       CASE WHEN rule.device_key IS NULL THEN 'NO_RULE'
            WHEN token IS NULL THEN 'FAILED'
            WHEN e.reading_value IS NULL THEN 'UNREADABLE'
            WHEN alert_type = 'BINARY' AND NOT regexp_full_match(token, '-?0+|0*1')
                THEN 'UNREADABLE'
            WHEN alert_type = 'BINARY' AND e.reading_value <> limit_value
              OR alert_type = 'THRESHOLD:UP' AND e.reading_value > limit_value
              OR alert_type = 'THRESHOLD:DOWN' AND e.reading_value < limit_value THEN 'ABNORMAL'
            ELSE 'NORMAL' END AS outcome,
       if(outcome LIKE '%NORMAL', e.reading_value, NULL) AS reading_value
FROM sensor_readings r
LEFT JOIN reading_extract e USING (reading_id)
LEFT JOIN device_rules_load rule ON upper(rule.device_key) = upper(r.device_key)
