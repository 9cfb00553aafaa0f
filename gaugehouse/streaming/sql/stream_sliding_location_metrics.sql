SELECT date_trunc('minute', timestamp) - to_minutes(back) AS window_start,
       date_trunc('minute', timestamp) + to_minutes(5 - back) AS window_end,
       location,
       count(*) AS event_count,
       count(*) FILTER (status IN ('degraded', 'offline')) AS unhealthy_count,
       avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature
FROM (SELECT *, unnest(range(5)) AS back FROM sensor_clean)
GROUP BY ALL
