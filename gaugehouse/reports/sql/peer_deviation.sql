WITH medians AS (
    SELECT location, date_trunc('hour', timestamp) AS hour_start, sensor_id,
           median(temperature) AS sensor_median
    FROM sensor_clean
    WHERE isfinite(temperature) AND location <> ''
    GROUP BY ALL
)
SELECT location, hour_start, sensor_id, count(*) OVER peers AS sensors, sensor_median,
       median(sensor_median) OVER peers AS location_median,
       abs(sensor_median - location_median) > 3.000001 AS deviates
FROM medians
WINDOW peers AS (PARTITION BY location, hour_start)
QUALIFY sensors >= 3
