WITH checked AS (SELECT *, {{is_valid}} AS passes FROM {{message_events}}),
     layers AS (
    SELECT 'bronze' AS layer, count(*) AS row_count FROM checked
    UNION ALL
    SELECT 'silver', count(DISTINCT (sensor_id, timestamp)) FROM checked WHERE passes
    UNION ALL
    SELECT 'dead_letter', count(*) FROM checked WHERE NOT passes
)
SELECT *, row_count AS distinct_keys FROM layers
