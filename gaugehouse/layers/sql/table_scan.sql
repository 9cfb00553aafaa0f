SELECT * FROM sensor_clean
