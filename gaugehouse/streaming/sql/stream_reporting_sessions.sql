WITH gaps AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp)
                          + INTERVAL 5 MINUTES AS starts
    FROM sensor_clean
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS burst
    FROM gaps
)
SELECT sensor_id, min(timestamp) AS first_at, max(timestamp) AS last_at, count(*) AS readings,
       avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature
FROM numbered
GROUP BY sensor_id, burst
