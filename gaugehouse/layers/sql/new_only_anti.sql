SELECT * FROM {{dedup_in_batch}} ANTI JOIN sensor_clean USING (sensor_id, timestamp)
