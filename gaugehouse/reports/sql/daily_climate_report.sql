WITH days AS (
    SELECT location, timestamp::DATE AS event_day, count(*) AS readings,
           quantile_cont(temperature, 0.05) AS p05_temperature,
           quantile_cont(temperature, 0.5) AS median_temperature,
           quantile_cont(temperature, 0.95) AS p95_temperature,
           avg(243.12 * gamma / (17.62 - gamma)) AS avg_dew_point
    FROM (
        SELECT *, ln(humidity / 100) + 17.62 * temperature / (243.12 + temperature) AS gamma
        FROM sensor_clean
        WHERE temperature BETWEEN -60 AND 80 AND humidity > 0 AND humidity <= 100
    )
    GROUP BY ALL
)
SELECT today.*, yesterday.median_temperature AS previous_median
FROM days AS today
LEFT JOIN days AS yesterday ON yesterday.location IS NOT DISTINCT FROM today.location
                           AND yesterday.event_day = today.event_day - 1
