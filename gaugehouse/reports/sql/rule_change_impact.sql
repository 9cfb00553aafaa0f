WITH judged AS (
    SELECT sensor_id, {{is_valid}} AS passes, coalesce({{is_valid_from_700_hpa}}, false) AS would_pass
    FROM sensor_raw
)
SELECT model, count(*) AS row_count, count(*) FILTER (passes) AS valid_now,
       count(*) FILTER (would_pass AND NOT passes) AS newly_valid,
       count(*) FILTER (passes AND NOT would_pass) AS newly_invalid,
       count(DISTINCT sensor_id) FILTER (passes <> would_pass) AS sensors_hit
FROM judged
LEFT JOIN sensor_registry USING (sensor_id)
GROUP BY model
