-- The readings that get an estimate, and the temperature that each really had.
WITH readings AS {{plausible_readings}}, known AS (
    SELECT sensor_id FROM readings
    WHERE isfinite(temperature) AND timestamp < TIMESTAMPTZ '2025-11-01 00:00:00Z'
    GROUP BY sensor_id
    HAVING count(*) >= 30
)
SELECT sensor_id, timestamp, CASE WHEN isfinite(temperature) THEN temperature END AS actual
FROM readings SEMI JOIN known USING (sensor_id)
WHERE timestamp >= TIMESTAMPTZ '2025-11-01 00:00:00Z'
