-- uses: reading_evaluate
SELECT device_key, date_trunc('hour', polled_at) AS hour_start, count(*) AS polls,
       count(*) FILTER (outcome IN ('FAILED', 'UNREADABLE')) AS unusable,
       count(*) FILTER (outcome = 'ABNORMAL') AS abnormal,
       min(reading_value) AS min_value, max(reading_value) AS max_value,
       last(reading_value ORDER BY polled_at, reading_id) FILTER (reading_value IS NOT NULL)
           AS last_value
FROM reading_evaluate
WHERE outcome <> 'NO_RULE'
GROUP BY ALL
