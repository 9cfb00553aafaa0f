WITH bronze AS (
    SELECT * FROM sensor_raw
    UNION ALL BY NAME
    SELECT *, 'infinity'::TIMESTAMPTZ AS _ingested_at FROM {{bronze_ingest}}
), readings AS (
    SELECT * FROM sensor_clean
    UNION ALL BY NAME
    SELECT * FROM (WITH sensor_raw AS (FROM bronze) SELECT * FROM {{new_only_anti}})
), fresh AS {{minute_metrics}}, layers AS (
    SELECT 'bronze' AS layer, timestamp, sensor_id, 1 AS events, if(status = 'active', 1, 0) AS active FROM bronze
    UNION ALL
    SELECT 'silver', timestamp, sensor_id, 1, if(status = 'active', 1, 0) FROM readings
    UNION ALL
    SELECT 'gold', window_start, sensor_id, event_count, active_count FROM {{gold_with_fresh_rows}}
)
SELECT layer, timestamp::DATE AS event_day, count(*) AS row_count, count(DISTINCT sensor_id) AS sensors,
       sum(events)::BIGINT AS events, sum(active)::BIGINT AS active_events
FROM layers
GROUP BY ALL
