SELECT *, sensor_id || '|' || timestamp::TIMESTAMP AS _dedup_key FROM {{distinct_keys}}
