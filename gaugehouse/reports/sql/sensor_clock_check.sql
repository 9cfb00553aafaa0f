WITH offsets AS (
    SELECT sensor_id, (epoch_us(timestamp) - epoch_us(msg_time)) / 1e6 AS seconds,
           abs(seconds) > 7 * 86400 AS has_jumped
    FROM {{message_events}}
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT sensor_id, count(*) AS messages, count(*) FILTER (has_jumped) AS jumped,
       quantile_cont(seconds, 0.9) FILTER (NOT has_jumped) AS offset_seconds,
       CASE WHEN offset_seconds > 60 THEN 'ahead'
            WHEN offset_seconds < -60 THEN 'behind'
            WHEN jumped > 0 THEN 'jumps'
            ELSE 'ok'
       END AS finding
FROM offsets
GROUP BY sensor_id
