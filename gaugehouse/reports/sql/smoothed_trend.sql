-- A weight of 0.5 ** 96, two days back, is too small to change a double.
SELECT reading.sensor_id, reading.timestamp, reading.humidity,
       weighted_avg(earlier.humidity,
                    pow(0.5, (epoch_us(reading.timestamp) - epoch_us(earlier.timestamp)) / 1800e6)
       ) AS smoothed
FROM sensor_clean AS reading
JOIN sensor_clean AS earlier
  ON earlier.sensor_id = reading.sensor_id
 AND earlier.timestamp BETWEEN reading.timestamp - INTERVAL 48 HOURS AND reading.timestamp
WHERE isfinite(reading.humidity) AND isfinite(earlier.humidity)
GROUP BY ALL
