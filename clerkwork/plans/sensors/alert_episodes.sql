-- uses: alert_trace, reading_streaks
WITH alerts AS (
    SELECT reading_id, device_key, polled_at AS opened_at, max(n) OVER whole_spell AS last_n,
           count(*) FILTER (decision = 'SKIP') OVER whole_spell AS suppressed
    FROM alert_trace JOIN reading_streaks USING (reading_id, device_key)
    WHERE abnormal
    WINDOW whole_spell AS (PARTITION BY device_key, spell)
    QUALIFY decision = 'ALERT'
)
SELECT a.reading_id, a.device_key, opened_at, normal.polled_at AS closed_at,
       (epoch_us(closed_at) - epoch_us(opened_at)) / 1e6 AS open_seconds, suppressed
FROM alerts a
LEFT JOIN reading_streaks normal ON normal.device_key = a.device_key AND normal.n = last_n + 1
