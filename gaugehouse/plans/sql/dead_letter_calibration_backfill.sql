WITH readings AS {{letter_events}}
SELECT sensor_id, timestamp, temperature, humidity, pressure, ph, location, status
FROM {{calibrated}} ANTI JOIN sensor_clean USING (sensor_id, timestamp)
WHERE {{is_valid}}
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, timestamp ORDER BY msg_time, msg_partition, msg_offset
) = 1
