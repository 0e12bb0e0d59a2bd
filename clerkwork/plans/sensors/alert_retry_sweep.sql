-- uses: reading_streaks, device_rules_load
WITH spells AS (
    SELECT *, min(polled_at) OVER (PARTITION BY device_key, spell) AS started_at
    FROM reading_streaks
    WHERE abnormal
), first_alerts AS (
    SELECT device_key, spell, streak::INT AS retry_count,
           (epoch_us(min(polled_at)) - epoch_us(min(started_at))) / 1e6 AS delay
    FROM spells
    WHERE streak IN (1, 2, 3, 5, 10)
    GROUP BY ALL
)
SELECT contract, retry_count, count(*) AS alerts, count(DISTINCT device_key) AS devices,
       avg(delay) AS mean_delay_seconds
FROM first_alerts JOIN device_rules_load USING (device_key)
GROUP BY ALL
