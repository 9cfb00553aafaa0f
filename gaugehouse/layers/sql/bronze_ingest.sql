SELECT sensor_id, timestamp, temperature, humidity, pressure, ph, location, status,
       msg_topic AS _kafka_topic, msg_partition AS _kafka_partition, msg_offset AS _kafka_offset
FROM {{message_events}}
