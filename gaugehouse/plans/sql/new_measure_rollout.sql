WITH payloads AS (
    SELECT * EXCLUDE (text),
           TRY_CAST(regexp_replace((object -> '$.co2_ppm')::VARCHAR, '^"(NaN|-?Infinity)"$', '\1') AS DOUBLE) AS co2_ppm
    FROM {{json_objects}}
), gained AS (
    SELECT * FROM {{payload_events}} ANTI JOIN sensor_clean USING (sensor_id, timestamp)
    WHERE {{is_valid}} AND (co2_ppm IS NULL OR co2_ppm BETWEEN 0 AND 1200)
    QUALIFY row_number() OVER (PARTITION BY sensor_id, timestamp ORDER BY msg_partition, msg_offset) = 1
), touched AS (
    SELECT * FROM (SELECT * FROM sensor_clean UNION ALL BY NAME SELECT * FROM gained)
    QUALIFY count(msg_offset) OVER (PARTITION BY date_trunc('minute', timestamp), sensor_id, location) > 0
), usual AS (
    WITH readings AS (FROM touched) SELECT * FROM {{minute_metrics}}
), added AS (
    -- The added measure follows the rules of the temperature.
    WITH readings AS (SELECT * REPLACE (co2_ppm AS temperature) FROM touched WHERE co2_ppm IS NOT NULL)
    SELECT * FROM {{minute_metrics}}
), fresh AS (
    SELECT usual.*, coalesce(added.event_count, 0) AS co2_ppm_count, added.avg_temperature AS avg_co2_ppm,
           added.min_temperature AS min_co2_ppm, added.max_temperature AS max_co2_ppm
    FROM usual
    LEFT JOIN added ON usual.window_start = added.window_start AND usual.sensor_id = added.sensor_id
                   AND usual.location IS NOT DISTINCT FROM added.location
)
SELECT * FROM {{gold_with_fresh_rows}}
