WITH values_of AS (
    SELECT is_incoming,
           unnest(['temperature', 'humidity', 'pressure', 'ph']) AS measure,
           unnest([temperature, humidity, pressure, ph]) AS value,
           unnest([4, 4, 8, 0.25]::DOUBLE[]) AS width
    FROM (SELECT *, true AS is_incoming FROM sensor_raw
          UNION ALL BY NAME
          SELECT *, false AS is_incoming FROM sensor_clean)
), bins AS (
    SELECT measure, floor(value / width) * width + 0 AS bin_start,
           count(*) FILTER (NOT is_incoming) AS history_count,
           count(*) FILTER (is_incoming) AS incoming_count
    FROM values_of
    WHERE isfinite(value)
    GROUP BY ALL
), shares AS (
    SELECT *,
           (history_count + 1) / sum(history_count + 1) OVER (PARTITION BY measure) AS was,
           (incoming_count + 1) / sum(incoming_count + 1) OVER (PARTITION BY measure) AS comes
    FROM bins
)
SELECT measure, bin_start, history_count, incoming_count,
       sum((comes - was) * ln(comes / was)) OVER (PARTITION BY measure) AS psi
FROM shares
