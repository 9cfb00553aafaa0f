SELECT bronze.sensor_id, bronze.timestamp, _ingested_at, _processed_at,
       (epoch_us(_processed_at) - epoch_us(_ingested_at)) / 1e6 AS latency_seconds
FROM {{valid_rows}} AS bronze
LEFT JOIN sensor_clean AS silver
       ON silver.sensor_id = bronze.sensor_id AND silver.timestamp = bronze.timestamp
      AND _processed_at BETWEEN _ingested_at AND _ingested_at + INTERVAL 10 MINUTES
