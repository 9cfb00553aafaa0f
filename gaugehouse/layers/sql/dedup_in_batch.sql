SELECT * FROM {{valid_rows}}
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, timestamp
    ORDER BY _ingested_at, _kafka_partition, _kafka_offset,
             temperature, humidity, pressure, ph, location, status, _kafka_topic
) = 1
