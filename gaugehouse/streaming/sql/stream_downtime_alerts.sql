SELECT sensor_id, timestamp AS silent_from,
       lead(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS back_at,
       status AS last_status
FROM {{plausible_readings}}
QUALIFY coalesce(back_at, max(timestamp) OVER ()) > timestamp + INTERVAL 2 HOURS
