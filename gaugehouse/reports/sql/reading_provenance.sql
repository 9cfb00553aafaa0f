SELECT sensor_id, timestamp, count(*) OVER reading AS copies,
       _ingested_at, _kafka_topic, _kafka_partition, _kafka_offset,
       bool_or((b.temperature, b.humidity, b.pressure, b.ph, b.location, b.status)
               IS NOT DISTINCT FROM
               (s.temperature, s.humidity, s.pressure, s.ph, s.location, s.status)
       ) OVER reading AS values_found
FROM {{valid_rows}} AS b JOIN sensor_clean AS s USING (sensor_id, timestamp)
WINDOW reading AS (PARTITION BY sensor_id, timestamp)
QUALIFY row_number() OVER (
    reading ORDER BY _ingested_at, _kafka_partition, _kafka_offset, _kafka_topic
) = 1
