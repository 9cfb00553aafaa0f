SELECT sensor_id, timestamp, temperature, humidity, pressure, ph, location, status,
       sensor_id || '|' || timestamp::TIMESTAMP AS _dedup_key
FROM {{new_only_anti}}
