WITH RECURSIVE hours AS (
    SELECT sensor_id, date_trunc('hour', timestamp) AS hour_start, median(ph) AS ph,
           row_number() OVER (PARTITION BY sensor_id ORDER BY hour_start) AS number
    FROM {{plausible_readings}}
    WHERE isfinite(ph)
    GROUP BY sensor_id, hour_start
), sums(sensor_id, number, hour_start, baseline, up, down) AS (
    SELECT sensor_id, max(number), max(hour_start), avg(ph), 0::DOUBLE, 0::DOUBLE
    FROM hours WHERE number <= 12 GROUP BY sensor_id
    UNION ALL
    SELECT hours.sensor_id, hours.number, hours.hour_start, baseline,
           greatest(0, if(greatest(up, down) > 0.500001, 0, up) + ph - baseline - 0.0625),
           greatest(0, if(greatest(up, down) > 0.500001, 0, down) + baseline - ph - 0.0625)
    FROM sums JOIN hours ON hours.sensor_id = sums.sensor_id AND hours.number = sums.number + 1
)
SELECT sensor_id, hour_start, if(up > down, 'up', 'down') AS direction, baseline,
       greatest(up, down) AS score
FROM sums
WHERE score > 0.500001
