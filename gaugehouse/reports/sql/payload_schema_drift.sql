SELECT field, json_type, count(*) AS messages,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       field IN ('sensor_id', 'timestamp', 'temperature', 'humidity', 'pressure', 'ph', 'location',
                 'status') AS in_schema
FROM {{payload_fields}}
GROUP BY field, json_type
