SELECT timestamp::DATE AS event_day, count(*) AS row_count,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM sensor_clean
GROUP BY ALL
