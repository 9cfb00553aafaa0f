SELECT DISTINCT sensor_id, timestamp FROM {{valid_rows}}
