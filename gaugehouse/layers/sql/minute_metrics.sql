-- The gold rows of `readings`. Values are summed as whole millionths, so that means are exact.
SELECT date_trunc('minute', timestamp) AS window_start,
       date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS window_end,
       sensor_id,
       location,
       round((sum(m[1]) // count(m[1]))::BIGINT * 0.000001, 2)::DOUBLE AS avg_temperature,
       round(min(m[1]) * 0.000001, 2)::DOUBLE AS min_temperature,
       round(max(m[1]) * 0.000001, 2)::DOUBLE AS max_temperature,
       round((sum(m[2]) // count(m[2]))::BIGINT * 0.000001, 2)::DOUBLE AS avg_humidity,
       round((sum(m[3]) // count(m[3]))::BIGINT * 0.000001, 2)::DOUBLE AS avg_pressure,
       round((sum(m[4]) // count(m[4]))::BIGINT * 0.000001, 2)::DOUBLE AS avg_ph,
       count(*) AS event_count,
       count(*) FILTER (status = 'active') AS active_count,
       count(*) FILTER (status = 'degraded') AS degraded_count,
       count(*) FILTER (status = 'offline') AS offline_count
FROM (
    SELECT *, [(TRY_CAST(value::VARCHAR AS DECIMAL(30, 6)) * 1000000)::BIGINT
               FOR value IN [temperature, humidity, pressure, ph]] AS m
    FROM readings
)
GROUP BY ALL
