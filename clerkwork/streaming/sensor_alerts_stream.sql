-- uses: reading_evaluate, device_state_load
WITH taken AS (
    FROM reading_evaluate JOIN (SELECT DISTINCT reading_id, received_at FROM sensor_readings)
        USING (reading_id)
    WHERE reading_value IS NOT NULL
    QUALIFY polled_at = max(polled_at)
        OVER (PARTITION BY device_key ORDER BY received_at, polled_at, reading_id)
), numbered AS (
    SELECT *, outcome = 'ABNORMAL' AS abnormal, row_number()
               OVER (PARTITION BY device_key ORDER BY received_at, polled_at, reading_id) AS n
    FROM taken
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY device_key ORDER BY n) AS spell,
           n - row_number() OVER (PARTITION BY device_key, reading_value ORDER BY n) AS run
    FROM numbered
    WHERE abnormal
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY device_key, reading_value, run ORDER BY n) AS streak,
           if(run = 0 AND reading_value = last_value, retry_qty, 0) AS carried
    FROM islands JOIN device_state_load USING (device_key)
)
SELECT reading_id, device_key, polled_at, reading_value
FROM counted
WHERE carried <= 5 AND carried + streak >= 5 AND NOT (alert_open AND spell = 0)
QUALIFY n = min(n) OVER (PARTITION BY device_key, spell)
