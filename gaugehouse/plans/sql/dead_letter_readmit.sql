SELECT sensor_id, timestamp, temperature, humidity, pressure, ph, location, status
FROM {{letter_events}} ANTI JOIN sensor_clean USING (sensor_id, timestamp)
WHERE {{is_valid_from_700_hpa}}
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, timestamp ORDER BY msg_time, msg_partition, msg_offset
) = 1
