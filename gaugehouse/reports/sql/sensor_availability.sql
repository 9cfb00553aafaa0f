WITH hours AS (
    SELECT *, unnest(range(TIMESTAMPTZ '2025-10-30 00:00:00Z', TIMESTAMPTZ '2025-11-01 20:00:00Z',
                           INTERVAL 1 HOUR)) AS hour_start
    FROM sensor_registry
), service AS (
    SELECT *, coalesce(hour_start >= installed_at, true)
              AND coalesce(hour_start + INTERVAL 1 HOUR <= retired_at, true) AS is_due
    FROM hours
), reports AS (
    SELECT sensor_id, date_trunc('hour', timestamp) AS hour_start,
           count(*) FILTER (status = 'active') AS active
    FROM sensor_clean
    GROUP BY ALL
)
SELECT sensor_id, count(*) FILTER (is_due) AS expected_hours,
       count(active) FILTER (is_due) AS reported_hours,
       count(*) FILTER (is_due AND active > 0) AS healthy_hours,
       100 * reported_hours / nullif(expected_hours, 0) AS availability_pct
FROM service LEFT JOIN reports USING (sensor_id, hour_start)
GROUP BY sensor_id
