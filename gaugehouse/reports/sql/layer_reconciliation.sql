WITH silver AS (
    SELECT date_trunc('minute', timestamp) AS window_start, sensor_id, location, count(*) AS readings
    FROM sensor_clean
    GROUP BY ALL
)
SELECT coalesce(silver.window_start, gold.window_start)::DATE AS event_day,
       CASE WHEN gold.sensor_id IS NULL THEN 'silver_only'
            WHEN silver.sensor_id IS NULL THEN 'gold_only'
            WHEN readings = event_count THEN 'count_equal'
            ELSE 'count_differs'
       END AS verdict,
       count(*) AS group_count,
       coalesce(sum(readings), 0)::BIGINT AS silver_events,
       coalesce(sum(event_count), 0)::BIGINT AS gold_events
FROM silver
FULL JOIN sensor_metrics_1min AS gold
       ON silver.window_start = gold.window_start AND silver.sensor_id = gold.sensor_id
      AND silver.location IS NOT DISTINCT FROM gold.location
GROUP BY ALL
