-- Gold with the rows of `fresh` in place of those with the same key.
SELECT * FROM fresh
UNION ALL BY NAME
SELECT stored.* EXCLUDE (_processed_at)
FROM sensor_metrics_1min AS stored
ANTI JOIN fresh ON stored.window_start = fresh.window_start AND stored.sensor_id = fresh.sensor_id
               AND stored.location IS NOT DISTINCT FROM fresh.location
