SELECT strftime(timestamp, 'year=%Y/month=%m/day=%d/hour=%H') AS folder,
       count(*) AS row_count, count(DISTINCT sensor_id) AS sensors,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM sensor_raw
GROUP BY ALL
