SELECT date_trunc('hour', timestamp) AS hour_start,
       count(*) FILTER (was_there) AS rows_then,
       count(*) AS rows_now,
       count(DISTINCT reading) FILTER (was_there) AS readings_then,
       count(DISTINCT reading) AS readings_now,
       readings_now > readings_then AS changed
FROM (
    SELECT timestamp, sensor_id || '|' || timestamp AS reading,
           _ingested_at <= TIMESTAMPTZ '2025-11-02 06:00:00Z' AS was_there
    FROM sensor_raw
)
GROUP BY hour_start
