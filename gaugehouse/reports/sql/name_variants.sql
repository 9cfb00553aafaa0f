WITH sent AS (
    SELECT 'sensor' AS kind, sensor_id AS sent_as, timestamp FROM sensor_clean
    UNION ALL
    SELECT 'location', location, timestamp FROM sensor_clean
), listed AS (
    SELECT 'sensor' AS kind, sensor_id AS listed_as FROM sensor_registry
    UNION ALL
    SELECT 'location', location FROM sensor_locations
), totals AS (
    SELECT kind, sent_as, count(*) AS readings, min(timestamp) AS first_at, max(timestamp) AS last_at
    FROM sent
    GROUP BY ALL
)
SELECT kind, sent_as, min(listed_as) AS listed_as, readings, first_at, last_at
FROM totals
JOIN listed USING (kind)
WHERE nfc_normalize(lower(trim(sent_as, E' \t\r\n'))) = nfc_normalize(lower(trim(listed_as, E' \t\r\n')))
GROUP BY ALL
HAVING NOT bool_or(sent_as = listed_as)
