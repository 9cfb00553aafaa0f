-- The hours that get a fault risk, and what came of each.
WITH hours AS (
    SELECT sensor_id, date_trunc('hour', timestamp) AS hour_start,
           2 * count(*) FILTER (status IN ('degraded', 'offline')) > count(*) AS faulty
    FROM {{plausible_readings}}
    GROUP BY ALL
)
SELECT hours.sensor_id, hours.hour_start, later.faulty AS fails_next
FROM hours
JOIN hours AS later
  ON later.sensor_id = hours.sensor_id AND later.hour_start = hours.hour_start + INTERVAL 1 HOUR
WHERE NOT hours.faulty AND hours.hour_start >= TIMESTAMPTZ '2025-11-01 00:00:00Z'
