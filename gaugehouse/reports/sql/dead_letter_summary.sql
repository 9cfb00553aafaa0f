SELECT date_trunc('hour', msg_time) AS hour_start, sensor_id, reason,
       count(*) AS letters, count(DISTINCT msg_value) AS distinct_letters
FROM (
    SELECT *, unnest(if({{is_valid}}, ['none'], {{failed_checks}})) AS reason
    FROM {{letter_events}}
)
GROUP BY ALL
