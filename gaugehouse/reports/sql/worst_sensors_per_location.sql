WITH days AS (
    SELECT window_start::DATE AS event_day, location, sensor_id,
           sum(event_count)::BIGINT AS total_event_count,
           sum(degraded_count + offline_count)::BIGINT AS unhealthy_count
    FROM sensor_metrics_1min
    GROUP BY ALL
    HAVING total_event_count > 0 AND unhealthy_count > 0
)
SELECT event_day, location,
       (row_number() OVER (
           PARTITION BY event_day, location
           ORDER BY unhealthy_count / total_event_count DESC, total_event_count DESC, sensor_id
       ))::INTEGER AS place,
       sensor_id, total_event_count, unhealthy_count,
       unhealthy_count / total_event_count AS unhealthy_share
FROM days
QUALIFY place <= 3
