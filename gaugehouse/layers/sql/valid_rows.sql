SELECT * FROM sensor_raw WHERE {{is_valid}}
