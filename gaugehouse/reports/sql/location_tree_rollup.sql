WITH RECURSIVE covers(location, inside, is_below) AS (
    SELECT location, location, false FROM sensor_locations
    UNION
    SELECT covers.location, child.location, true
    FROM covers JOIN sensor_locations AS child ON child.parent_location = covers.inside
)
SELECT place.location, count(DISTINCT inside) AS locations, bool_or(loops) AS in_loop,
       count(DISTINCT sensor_id) AS sensors,
       coalesce(sum(event_count), 0)::BIGINT AS event_count,
       coalesce(sum(active_count), 0)::BIGINT AS active_count
FROM (
    SELECT location, inside, bool_or(is_below AND inside = location) AS loops
    FROM covers GROUP BY ALL
) AS place
LEFT JOIN sensor_metrics_1min AS gold ON gold.location = inside
GROUP BY ALL
