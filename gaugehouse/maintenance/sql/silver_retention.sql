SELECT sensor_id, date_trunc('hour', timestamp) AS hour_start,
       if(timestamp < TIMESTAMPTZ '2025-10-31 06:00:00Z', 'archive', 'live') AS tier,
       count(*) AS event_count,
       avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature,
       min(temperature) FILTER (isfinite(temperature)) AS min_temperature,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature
FROM sensor_clean
GROUP BY ALL
