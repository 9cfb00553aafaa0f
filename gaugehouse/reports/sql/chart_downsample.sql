WITH picked AS (
    SELECT sensor_id, timestamp, temperature,
           [if(row_number() OVER (in_hour ORDER BY timestamp) = 1, 'first', NULL),
            if(row_number() OVER (in_hour ORDER BY timestamp DESC) = 1, 'last', NULL),
            if(row_number() OVER (in_hour ORDER BY temperature, timestamp) = 1, 'min', NULL),
            if(row_number() OVER (in_hour ORDER BY temperature DESC, timestamp) = 1, 'max', NULL)
           ] AS picks
    FROM sensor_clean
    WHERE isfinite(temperature)
    WINDOW in_hour AS (PARTITION BY sensor_id, date_trunc('hour', timestamp))
)
SELECT sensor_id, timestamp, temperature, [pick FOR pick IN picks IF pick IS NOT NULL] AS roles
FROM picked
WHERE len(roles) > 0
