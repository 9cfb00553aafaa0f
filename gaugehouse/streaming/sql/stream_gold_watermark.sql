WITH believed AS (
    SELECT *, date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS closes_at,
           _processed_at < TIMESTAMPTZ '2025-11-01 00:00:00Z' AS in_first_delivery
    FROM sensor_clean
    WHERE timestamp <= _processed_at + INTERVAL 5 MINUTES
), readings AS (
    SELECT * FROM believed
    QUALIFY closes_at <= max(timestamp) OVER () - INTERVAL 5 MINUTES
        AND (in_first_delivery OR coalesce(
                closes_at > max(timestamp) FILTER (in_first_delivery) OVER () - INTERVAL 5 MINUTES,
                true))
)
SELECT * FROM {{minute_metrics}}
