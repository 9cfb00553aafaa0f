SELECT sensor_id, timestamp, temperature, humidity, pressure, ph, location, status,
       _ingested_at, _kafka_topic, _kafka_partition, _kafka_offset, reasons
FROM {{invalid_rows}}
