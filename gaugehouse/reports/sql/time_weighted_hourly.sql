WITH holds AS (
    SELECT sensor_id, temperature, timestamp,
           least(lead(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp),
                 timestamp + INTERVAL 1 HOUR) AS until
    FROM sensor_clean
    WHERE isfinite(temperature)
), parts AS (
    SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR))
              - epoch_us(greatest(timestamp, hour_start)) AS held
    FROM (
        SELECT *, unnest(range(date_trunc('hour', timestamp), until, INTERVAL 1 HOUR)) AS hour_start
        FROM holds
    )
)
SELECT sensor_id, hour_start, sum(held) / 1e6 AS covered_seconds,
       sum(temperature * held) / sum(held) AS avg_temperature
FROM parts
GROUP BY ALL
