WITH taken AS (
    SELECT sensor_id, date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS closes_at,
           max(timestamp) OVER (
               ORDER BY epoch_us(_ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest
    FROM {{valid_rows}}
    WHERE timestamp <= _ingested_at + INTERVAL 5 MINUTES
)
SELECT delay_minutes, (SELECT count(*) FROM taken) AS row_count,
       count(sensor_id) AS lost_rows, count(DISTINCT sensor_id) AS sensors_hit
FROM (SELECT unnest([1, 5, 15, 60, 360]) AS delay_minutes)
LEFT JOIN taken ON closes_at <= newest - to_minutes(delay_minutes)
GROUP BY delay_minutes
