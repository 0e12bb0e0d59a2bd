SELECT upper(device_key) AS device, timezone('UTC', polled_at)::DATE AS poll_date,
       count(*) FILTER (http_status BETWEEN 200 AND 299) AS "stored",
       count(*) - "stored" AS quarantined,
       count(*) FILTER (received_at > polled_at + INTERVAL 10 MINUTE) AS late
FROM (SELECT DISTINCT * FROM sensor_readings)
GROUP BY device, poll_date
