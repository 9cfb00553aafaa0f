WITH pairs AS (
    SELECT sensor_id, status = 'active' AS up, lead(status) OVER series = 'active' AS next_up,
           epoch_us(lead(timestamp) OVER series) - epoch_us(timestamp) AS length
    FROM sensor_clean
    WHERE status IN ('active', 'degraded', 'offline')
    WINDOW series AS (PARTITION BY sensor_id ORDER BY timestamp)
)
SELECT model, firmware, count(DISTINCT sensor_id) AS sensors,
       sum(if(up, length, 0)) / 1e6 AS up_seconds,
       sum(if(up, 0, length)) / 1e6 AS down_seconds,
       count(*) FILTER (up AND NOT next_up) AS failures,
       count(*) FILTER (next_up AND NOT up) AS recoveries,
       up_seconds / nullif(failures, 0) AS mtbf_seconds,
       down_seconds / nullif(recoveries, 0) AS mttr_seconds
FROM pairs LEFT JOIN sensor_registry USING (sensor_id)
WHERE length <= 7200e6
GROUP BY model, firmware
