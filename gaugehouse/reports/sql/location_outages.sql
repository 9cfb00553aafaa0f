WITH silences AS (
    SELECT home_location AS location, sensor_id, timestamp AS silent_from,
           lead(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS back_at
    FROM {{plausible_readings}} JOIN sensor_registry USING (sensor_id)
    WHERE home_location IS NOT NULL
    QUALIFY back_at > silent_from + INTERVAL 2 HOURS
), moments AS (
    SELECT DISTINCT location, unnest([silent_from, back_at]) AS moment FROM silences
), levels AS (
    SELECT location, moment, count(*) FILTER (moment >= silent_from AND moment < back_at) AS silent
    FROM moments JOIN silences USING (location)
    GROUP BY ALL
), steps AS (
    SELECT *, lead(moment) OVER in_order AS until, count(*) FILTER (silent < 2) OVER in_order AS run
    FROM levels
    WINDOW in_order AS (PARTITION BY location ORDER BY moment)
), outages AS (
    SELECT location, min(moment) AS started_at, max(until) AS ended_at, max(silent) AS peak_sensors
    FROM steps
    WHERE silent >= 2
    GROUP BY location, run
)
SELECT outages.*, count(DISTINCT sensor_id) AS sensors
FROM outages JOIN silences USING (location)
WHERE silent_from < ended_at AND back_at > started_at
GROUP BY ALL
