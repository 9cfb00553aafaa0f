WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp)
              - row_number() OVER (PARTITION BY sensor_id, status ORDER BY timestamp) AS run
    FROM sensor_clean
)
SELECT sensor_id, min(timestamp) AS started_at, max(timestamp) AS last_at, status,
       count(*) AS readings,
       lead(min(timestamp)) OVER in_order AS ended_at, lead(status) OVER in_order AS next_status
FROM numbered
GROUP BY sensor_id, status, run
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY min(timestamp))
