WITH pairs AS (
    SELECT sensor_id,
           unnest(['temperature', 'temperature', 'temperature', 'humidity', 'humidity', 'pressure'])
               AS measure_a,
           unnest(['humidity', 'pressure', 'ph', 'pressure', 'ph', 'ph']) AS measure_b,
           unnest([temperature, temperature, temperature, humidity, humidity, pressure]) AS x,
           unnest([humidity, pressure, ph, pressure, ph, ph]) AS y
    FROM sensor_clean
)
SELECT sensor_id, measure_a, measure_b, count(a) AS readings,
       if(count(a) >= 3 AND min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
FROM (
    SELECT *, if(isfinite(x) AND isfinite(y), x, NULL) AS a, if(a IS NULL, NULL, y) AS b FROM pairs
)
GROUP BY ALL
