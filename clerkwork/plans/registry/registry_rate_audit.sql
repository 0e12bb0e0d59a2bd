WITH calls AS (
    SELECT DISTINCT call_id, client_name, timezone('UTC', called_at) AS called_at
    FROM registry_calls
)
SELECT c.call_id, c.client_name, c.called_at,
       count(*) FILTER (p.called_at >= c.called_at - INTERVAL 1 SECOND) AS last_second,
       count(*) FILTER (p.called_at >= c.called_at - INTERVAL 1 MINUTE) AS last_minute,
       count(p.call_id) AS last_hour,
       last_second >= 2 OR last_minute >= 100 OR last_hour >= 5000 AS over_limit
FROM calls c
LEFT JOIN calls p
    ON p.client_name = c.client_name AND p.called_at >= c.called_at - INTERVAL 1 HOUR
   AND (p.called_at, p.call_id) < (c.called_at, c.call_id)
GROUP BY c.call_id, c.client_name, c.called_at
