-- Bronze rows from before the replay's start still enter silver, but leave gold to the next refresh.
WITH readings AS (
    SELECT * FROM sensor_raw
    WHERE timestamp >= TIMESTAMPTZ '2025-11-01 18:00:00Z' AND {{is_valid}}
      AND isfinite(temperature) AND location IS NOT NULL AND status IN ('active', 'degraded', 'offline')
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, timestamp
        ORDER BY _ingested_at, _kafka_partition, _kafka_offset,
                 temperature, humidity, pressure, ph, location, status
    ) = 1
)
SELECT * EXCLUDE (_processed_at) FROM sensor_metrics_1min
WHERE window_start < TIMESTAMPTZ '2025-11-01 18:00:00Z'
UNION ALL
SELECT * FROM {{minute_metrics}}
