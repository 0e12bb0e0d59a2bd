-- uses: reading_streaks, device_state_load
WITH counted AS (
    SELECT r.*, s.alert_open AND spell = 0 AS still_open,
           CASE WHEN NOT abnormal THEN 0
                WHEN streak < n OR reading_value IS DISTINCT FROM last_value THEN least(streak, 5)
                WHEN s.retry_qty >= 5 THEN s.retry_qty
                ELSE least(s.retry_qty + streak, 5) END::INT AS retries
    FROM reading_streaks r JOIN device_state_load s USING (device_key)
), latched AS (
    SELECT *, count(*) FILTER (retries = 5)
               OVER (PARTITION BY device_key, abnormal, spell ORDER BY n) AS hits
    FROM counted
)
SELECT reading_id, device_key, retries AS retry_qty,
       abnormal AND (still_open OR hits > 0) AS alert_open,
       CASE WHEN retries = 5 THEN if(still_open OR hits > 1, 'SKIP', 'ALERT') END AS decision
FROM latched
