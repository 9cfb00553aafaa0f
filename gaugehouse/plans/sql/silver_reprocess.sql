WITH kept AS (
    SELECT * EXCLUDE (_processed_at, _dedup_key) FROM sensor_clean
    WHERE timestamp < TIMESTAMPTZ '2025-11-01 18:00:00Z'
)
SELECT * FROM kept
UNION ALL
SELECT sensor_id, timestamp, temperature, humidity, pressure, ph, location, status
FROM sensor_raw ANTI JOIN kept USING (sensor_id, timestamp)
WHERE {{is_valid_from_700_hpa}}
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, timestamp
    ORDER BY _ingested_at, _kafka_partition, _kafka_offset,
             temperature, humidity, pressure, ph, location, status
) = 1
