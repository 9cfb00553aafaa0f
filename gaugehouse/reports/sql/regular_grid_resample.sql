WITH slots AS (
    SELECT sensor_id, time_bucket(INTERVAL 5 MINUTES, timestamp) AS slot_start,
           avg(temperature) AS temperature, count(*) AS readings
    FROM sensor_clean
    WHERE isfinite(temperature)
    GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('minute', slot_start, lead(slot_start) OVER series) // 5 AS steps,
           lead(temperature) OVER series - temperature AS rise
    FROM slots
    WINDOW series AS (PARTITION BY sensor_id ORDER BY slot_start)
)
SELECT *, false AS filled FROM slots
UNION ALL
SELECT sensor_id, slot_start + to_minutes(5 * step), temperature + rise * step / steps, 0, true
FROM (SELECT *, unnest(range(1, steps)) AS step FROM gaps WHERE steps <= 12)
