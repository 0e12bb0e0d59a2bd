-- uses: reading_evaluate
-- The usable readings with their position in the device, the spell and the run of one value.
WITH numbered AS (
    SELECT *, outcome = 'ABNORMAL' AS abnormal,
           row_number() OVER (PARTITION BY device_key ORDER BY polled_at, reading_id) AS n
    FROM reading_evaluate
    WHERE reading_value IS NOT NULL
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY device_key, abnormal ORDER BY n) AS spell,
           n - row_number() OVER (PARTITION BY device_key, reading_value ORDER BY n) AS run
    FROM numbered
)
SELECT *, row_number() OVER (PARTITION BY device_key, abnormal, spell ORDER BY n) AS place,
       row_number() OVER (PARTITION BY device_key, reading_value, run ORDER BY n) AS streak
FROM islands
