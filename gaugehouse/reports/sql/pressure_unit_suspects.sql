WITH units(unit, gain) AS (
    VALUES ('Pa', 0.01::DOUBLE), ('kPa', 10), ('inHg', 33.8639), ('psi', 68.9476), ('bar', 1000)
)
SELECT sensor_id, unit, gain, count(DISTINCT timestamp) AS readings,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM {{letter_events}}
JOIN units ON pressure * gain BETWEEN 800 AND 1100
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
HAVING readings >= 3
