SELECT sensor_id, location,
       sum(active_count)::BIGINT AS active_count,
       sum(degraded_count)::BIGINT AS degraded_count,
       sum(offline_count)::BIGINT AS offline_count,
       sum(event_count)::BIGINT AS total_event_count,
       ((20000 * sum(active_count) + sum(event_count)) // nullif(2 * sum(event_count), 0))::DOUBLE
           / 100 AS health_pct
FROM sensor_metrics_1min
WHERE window_start >= (SELECT max(_processed_at) FROM sensor_metrics_1min) - INTERVAL 1 HOUR
GROUP BY ALL
ORDER BY health_pct NULLS LAST, sensor_id, location NULLS FIRST
