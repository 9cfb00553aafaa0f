-- The hours that get a forecast, and the temperature that each really had.
WITH series AS (
    SELECT sensor_id, date_trunc('hour', timestamp) AS hour_start, median(temperature) AS actual
    FROM {{plausible_readings}}
    WHERE isfinite(temperature)
    GROUP BY ALL
), hours AS (
    SELECT sensor_id, TIMESTAMPTZ '2025-11-01 00:00:00Z' + to_hours(unnest(range(24))) AS hour_start
    FROM series
    GROUP BY sensor_id
    HAVING count(*) FILTER (series.hour_start < TIMESTAMPTZ '2025-11-01 00:00:00Z') >= 24
)
SELECT * FROM hours LEFT JOIN series USING (sensor_id, hour_start)
