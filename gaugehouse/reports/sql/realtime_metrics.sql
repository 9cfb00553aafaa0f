SELECT sensor_id, location, avg_temperature, avg_humidity, event_count, window_start
FROM sensor_metrics_1min
WHERE window_start >= (SELECT max(_processed_at) FROM sensor_metrics_1min) - INTERVAL 5 MINUTES
ORDER BY window_start DESC, sensor_id, location NULLS FIRST
