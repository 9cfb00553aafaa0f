WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp)
              - row_number() OVER (PARTITION BY sensor_id, location, side ORDER BY timestamp) AS run
    FROM {{band_sides}}
)
SELECT sensor_id, min(timestamp) AS started_at, max(timestamp) AS last_at, location, side,
       count(*) AS readings,
       if(side = 'low', min(temperature), max(temperature)) AS peak_temperature
FROM numbered
WHERE side IS NOT NULL
GROUP BY sensor_id, location, side, run
HAVING last_at >= started_at + INTERVAL 15 MINUTES
