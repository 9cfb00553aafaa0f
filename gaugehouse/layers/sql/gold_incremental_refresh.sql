WITH readings AS (
    SELECT * FROM sensor_clean
    QUALIFY max(_processed_at) OVER (
        PARTITION BY date_trunc('minute', timestamp), sensor_id, location
    ) >= TIMESTAMPTZ '2025-11-01 12:00:00Z'
)
SELECT fresh.*, CASE WHEN stored.sensor_id IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM {{minute_metrics}} AS fresh
LEFT JOIN sensor_metrics_1min AS stored
       ON stored.window_start = fresh.window_start AND stored.sensor_id = fresh.sensor_id
      AND stored.location IS NOT DISTINCT FROM fresh.location
