-- The basic rules that a row fails, in order.
[reason FOR reason IN [
    CASE WHEN sensor_id IS NULL THEN 'sensor_id' END,
    CASE WHEN timestamp IS NULL THEN 'timestamp' END,
    CASE WHEN humidity BETWEEN 0 AND 100 THEN NULL ELSE 'humidity' END,
    CASE WHEN pressure BETWEEN 800 AND 1100 THEN NULL ELSE 'pressure' END,
    CASE WHEN ph BETWEEN 0 AND 14 THEN NULL ELSE 'ph' END
] IF reason IS NOT NULL]
