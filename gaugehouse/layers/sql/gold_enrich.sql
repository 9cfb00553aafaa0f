SELECT window_start, gold.sensor_id, gold.location, avg_temperature, event_count,
       sensor.sensor_id IS NOT NULL AS registered, model, firmware, kind, parent_location,
       CASE WHEN place.location IS NOT NULL AND isfinite(avg_temperature)
            THEN coalesce(NOT isfinite(low_limit) OR avg_temperature >= low_limit, true)
             AND coalesce(NOT isfinite(high_limit) OR avg_temperature <= high_limit, true)
       END AS within_limits
FROM sensor_metrics_1min AS gold
LEFT JOIN sensor_registry AS sensor ON sensor.sensor_id = gold.sensor_id
LEFT JOIN sensor_locations AS place ON place.location = gold.location
