SELECT window_start, location,
       round((sum(m[1]) // count(m[1]))::BIGINT * 0.000001, 2)::DOUBLE AS avg_temperature,
       round((sum(m[2]) // count(m[2]))::BIGINT * 0.000001, 2)::DOUBLE AS avg_humidity,
       count(*) AS event_count, count(DISTINCT sensor_id) AS sensors
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, timestamp) AS window_start,
           [(TRY_CAST(value::VARCHAR AS DECIMAL(30, 6)) * 1000000)::BIGINT
            FOR value IN [temperature, humidity]] AS m
    FROM sensor_clean
)
WHERE window_start >= (SELECT max(_processed_at) FROM sensor_clean) - INTERVAL 24 HOURS
GROUP BY ALL
