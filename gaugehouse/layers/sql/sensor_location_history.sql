WITH moves AS (
    SELECT sensor_id, location, timestamp
    FROM {{plausible_readings}}
    WHERE location <> ''
    QUALIFY location IS DISTINCT FROM lag(location) OVER (PARTITION BY sensor_id ORDER BY timestamp)
)
SELECT sensor_id, row_number() OVER series AS stay, location,
       timestamp AS valid_from, lead(timestamp) OVER series AS valid_to
FROM moves
WINDOW series AS (PARTITION BY sensor_id ORDER BY timestamp)
