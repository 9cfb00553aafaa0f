WITH senders AS (
    SELECT sensor_id, count(*) AS sent, max(timestamp) AS last_at,
           arg_max_null(location, timestamp) AS last_location
    FROM {{plausible_readings}}
    GROUP BY ALL
)
SELECT sensor_id, coalesce(sent, 0) AS readings, last_at, last_location,
       CASE WHEN sensor_registry.sensor_id IS NULL THEN 'unregistered'
            WHEN sent IS NULL THEN 'never_seen'
            WHEN last_at > retired_at THEN 'sends_after_retirement'
            WHEN last_location <> home_location THEN 'misplaced'
            ELSE 'ok'
       END AS finding
FROM senders FULL JOIN sensor_registry USING (sensor_id)
