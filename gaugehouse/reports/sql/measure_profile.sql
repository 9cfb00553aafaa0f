WITH values_of AS (
    SELECT model,
           unnest(['temperature', 'humidity', 'pressure', 'ph']) AS measure,
           unnest([temperature, humidity, pressure, ph]) AS value,
           unnest([NULL, 0, 800, 0]) AS low,
           unnest([NULL, 100, 1100, 14]) AS high
    FROM sensor_raw LEFT JOIN sensor_registry USING (sensor_id)
)
SELECT model, measure, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (NOT isfinite(value)) AS nonfinite_count,
       count(*) FILTER (number < low) AS below_count,
       count(*) FILTER (number > high) AS above_count,
       min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value, stddev_samp(number) AS stddev_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS number FROM values_of)
GROUP BY ALL
