-- uses: alert_trace, reading_streaks
SELECT polled_at::DATE AS run_date, device_key, count(*) AS readings,
       count(*) FILTER (decision = 'ALERT') AS alerts, arg_max(reading_value, n) AS last_value,
       arg_max(retry_qty, n) AS retry_qty, arg_max(alert_open, n) AS alert_open
FROM alert_trace JOIN reading_streaks USING (reading_id, device_key)
GROUP BY run_date, device_key
