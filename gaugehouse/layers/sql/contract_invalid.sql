SELECT *, {{failed_checks}} || [reason FOR reason IN [
           CASE WHEN isfinite(temperature) THEN NULL ELSE 'temperature' END,
           CASE WHEN location IS NULL THEN 'location' END,
           CASE WHEN status IN ('active', 'degraded', 'offline') THEN NULL ELSE 'status' END
       ] IF reason IS NOT NULL] AS reasons
FROM sensor_raw
WHERE len(reasons) > 0
