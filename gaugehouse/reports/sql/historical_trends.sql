SELECT window_start, location,
       round((sum(m[1]) // count(m[1]))::BIGINT * 0.000001, 2)::DOUBLE AS avg_temperature,
       round((sum(m[2]) // count(m[2]))::BIGINT * 0.000001, 2)::DOUBLE AS avg_humidity
FROM (
    SELECT *, [(TRY_CAST(value::VARCHAR AS DECIMAL(30, 6)) * 1000000)::BIGINT
               FOR value IN [avg_temperature, avg_humidity]] AS m
    FROM sensor_metrics_1min
)
WHERE window_start >= (SELECT max(_processed_at) FROM sensor_metrics_1min) - INTERVAL 24 HOURS
GROUP BY ALL
ORDER BY window_start, location NULLS LAST
