SELECT sensor_id,
       count(*) AS event_count,
       count(*) FILTER (status = 'active') AS active_count,
       count(*) FILTER (status = 'degraded') AS degraded_count,
       count(*) FILTER (status = 'offline') AS offline_count
FROM sensor_clean
GROUP BY ALL
