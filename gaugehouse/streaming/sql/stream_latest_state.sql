SELECT * EXCLUDE (_processed_at, _dedup_key),
       max(timestamp) FILTER (status = 'active') OVER sensor AS last_active_at,
       count(*) OVER sensor AS readings
FROM sensor_clean
WHERE timestamp <= _processed_at + INTERVAL 5 MINUTES
WINDOW sensor AS (PARTITION BY sensor_id)
QUALIFY timestamp = max(timestamp) OVER sensor
