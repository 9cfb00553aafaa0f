WITH readings AS (FROM sensor_clean)
SELECT * FROM {{minute_metrics}}
