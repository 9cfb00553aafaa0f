SELECT msg_topic, msg_partition, msg_offset,
       sensor_id, timestamp, temperature, humidity, pressure, ph, location, status
FROM {{message_events}}
