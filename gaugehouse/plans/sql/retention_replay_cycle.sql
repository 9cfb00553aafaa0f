WITH readings AS {{dedup_in_batch}}
SELECT 'gold' AS tier, window_start AS period_start, sensor_id, location, event_count,
       avg_temperature, min_temperature, max_temperature
FROM {{minute_metrics}}
UNION ALL
SELECT if(timestamp < TIMESTAMPTZ '2025-11-02 06:00:00Z', 'archive', 'live'), date_trunc('hour', timestamp),
       sensor_id, NULL, count(*),
       avg(temperature) FILTER (isfinite(temperature)),
       min(temperature) FILTER (isfinite(temperature)),
       max(temperature) FILTER (isfinite(temperature))
FROM readings
GROUP BY ALL
