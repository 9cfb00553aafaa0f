WITH widened AS (
    SELECT object ->> '$.sensor_id' AS sensor_id,
           TRY_CAST(json_extract(object, '$.co2_ppm')::VARCHAR AS DOUBLE) AS co2_ppm
    FROM {{json_objects}}
    UNION ALL
    SELECT sensor_id, NULL FROM sensor_raw
)
SELECT sensor_id, count(*) AS row_count,
       count(*) FILTER (isfinite(co2_ppm)) AS co2_rows,
       avg(co2_ppm) FILTER (isfinite(co2_ppm)) AS avg_co2_ppm
FROM widened
GROUP BY ALL
