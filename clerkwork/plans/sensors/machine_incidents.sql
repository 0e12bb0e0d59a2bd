-- uses: alert_episodes, device_rules_load
WITH episodes AS (
    SELECT upper(object_id) AS machine, device_key, opened_at, closed_at
    FROM alert_episodes JOIN device_rules_load USING (device_key)
), starts AS (
    SELECT DISTINCT machine, opened_at AS started_at FROM episodes e
    WHERE NOT EXISTS (
        FROM episodes o
        WHERE o.machine = e.machine AND o.opened_at < e.opened_at
          AND coalesce(o.closed_at >= e.opened_at, true))
)
SELECT e.machine, started_at, if(bool_or(closed_at IS NULL), NULL, max(closed_at)) AS ended_at,
       count(*) AS alerts, count(DISTINCT device_key) AS devices
FROM episodes e ASOF JOIN starts s ON e.machine = s.machine AND opened_at >= started_at
GROUP BY ALL
