WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp) - row_number() OVER (
                  PARTITION BY sensor_id, humidity, pressure, ph ORDER BY timestamp
              ) AS run
    FROM sensor_clean
)
SELECT sensor_id, min(timestamp) AS first_at, max(timestamp) AS last_at, count(*) AS readings,
       humidity, pressure, ph
FROM numbered
WHERE isfinite(humidity) AND isfinite(pressure) AND isfinite(ph)
GROUP BY sensor_id, humidity, pressure, ph, run
HAVING readings >= 5
