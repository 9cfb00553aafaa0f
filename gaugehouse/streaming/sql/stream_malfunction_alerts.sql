SELECT sensor_id, date_trunc('hour', msg_time) AS hour_start,
       count(DISTINCT timestamp) AS rejected_readings,
       min(msg_time) AS first_sent, max(msg_time) AS last_sent
FROM {{letter_events}}
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
HAVING rejected_readings >= 5
