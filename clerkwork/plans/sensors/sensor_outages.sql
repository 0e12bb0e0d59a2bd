WITH polls AS (
    SELECT DISTINCT reading_id, upper(device_key) AS device, http_status,
           timezone('UTC', polled_at) AS polled,
           coalesce(http_status NOT BETWEEN 200 AND 299, true) AS failed
    FROM sensor_readings
), numbered AS (
    SELECT *, row_number() OVER in_order AS n, lead(polled) OVER in_order AS next_poll
    FROM polls
    WINDOW in_order AS (PARTITION BY device ORDER BY polled, reading_id)
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY device ORDER BY n) AS run
    FROM numbered
    WHERE failed
)
SELECT arg_min(reading_id, n) AS first_reading_id, device, min(polled) AS started_at,
       count(*) AS failed_polls, count(*) - count(http_status) AS timeouts,
       last(next_poll ORDER BY n) AS recovered_at
FROM runs
GROUP BY device, run
HAVING count(*) >= 3
