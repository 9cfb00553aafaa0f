-- Each finite temperature with the side of its location's band that it lies beyond, if any.
SELECT sensor_id, timestamp, location, temperature, low_limit, high_limit,
       CASE WHEN isfinite(low_limit) AND temperature < low_limit THEN 'low'
            WHEN isfinite(high_limit) AND temperature > high_limit THEN 'high'
       END AS side
FROM sensor_clean LEFT JOIN sensor_locations USING (location)
WHERE isfinite(temperature)
