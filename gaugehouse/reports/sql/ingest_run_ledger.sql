WITH checked AS (
    SELECT *, {{is_valid}} AS passes,
           EXISTS (FROM sensor_clean AS silver
                   WHERE silver.sensor_id = bronze.sensor_id AND silver.timestamp = bronze.timestamp
           ) AS is_stored
    FROM sensor_raw AS bronze
), judged AS (
    SELECT _ingested_at,
           CASE WHEN NOT passes THEN 'invalid'
                WHEN is_stored THEN 'already_stored'
                WHEN rank() OVER copies > 1 THEN 'earlier_run'
                WHEN row_number() OVER copies > 1 THEN 'same_run'
                ELSE 'new'
           END AS fate
    FROM checked
    WINDOW copies AS (PARTITION BY sensor_id, timestamp, passes ORDER BY _ingested_at)
)
SELECT _ingested_at, count(*) AS rows_in,
       count(*) FILTER (fate = 'invalid') AS invalid,
       count(*) FILTER (fate = 'already_stored') AS already_stored,
       count(*) FILTER (fate = 'earlier_run') AS earlier_run,
       count(*) FILTER (fate = 'same_run') AS same_run,
       count(*) FILTER (fate = 'new') AS new_readings
FROM judged
GROUP BY ALL
