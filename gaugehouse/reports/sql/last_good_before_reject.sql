WITH rejects AS (
    SELECT sensor_id, timestamp, count(*) AS letters
    FROM {{letter_events}}
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT rejects.*, earlier.timestamp AS before_at, earlier.humidity AS before_humidity,
       earlier.pressure AS before_pressure, earlier.ph AS before_ph, later.timestamp AS after_at
FROM rejects
ASOF LEFT JOIN sensor_clean AS earlier
            ON earlier.sensor_id = rejects.sensor_id AND rejects.timestamp > earlier.timestamp
ASOF LEFT JOIN sensor_clean AS later
            ON later.sensor_id = rejects.sensor_id AND rejects.timestamp < later.timestamp
