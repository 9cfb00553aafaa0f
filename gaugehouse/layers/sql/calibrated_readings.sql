WITH readings AS (
    SELECT sensor_id, timestamp, temperature, humidity, pressure, ph FROM sensor_clean
)
SELECT * FROM {{calibrated}}
