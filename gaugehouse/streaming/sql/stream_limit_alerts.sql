SELECT sensor_id, timestamp, location, temperature, side,
       if(side = 'low', low_limit, high_limit) AS limit_value
FROM {{band_sides}}
WHERE side IS NOT NULL
