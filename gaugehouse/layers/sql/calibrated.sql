-- The rows of `readings` with their measures corrected, and the number of calibrations applied.
WITH entries AS (
    SELECT sensor_id, metric, valid_from, coalesce(gain, 1) AS gain, coalesce(shift, 0) AS shift
    FROM sensor_calibrations
    QUALIFY calibration_id = max(calibration_id) OVER (PARTITION BY sensor_id, metric, valid_from)
)
SELECT r.* REPLACE (
           coalesce(temperature * t.gain + t.shift, temperature) AS temperature,
           coalesce(humidity * h.gain + h.shift, humidity) AS humidity,
           coalesce(pressure * p.gain + p.shift, pressure) AS pressure,
           coalesce(ph * a.gain + a.shift, ph) AS ph
       ),
       list_count([t.gain, h.gain, p.gain, a.gain])::INTEGER AS calibrations
FROM readings AS r
ASOF LEFT JOIN (FROM entries WHERE metric = 'temperature') AS t
            ON t.sensor_id = r.sensor_id AND r.timestamp >= t.valid_from
ASOF LEFT JOIN (FROM entries WHERE metric = 'humidity') AS h
            ON h.sensor_id = r.sensor_id AND r.timestamp >= h.valid_from
ASOF LEFT JOIN (FROM entries WHERE metric = 'pressure') AS p
            ON p.sensor_id = r.sensor_id AND r.timestamp >= p.valid_from
ASOF LEFT JOIN (FROM entries WHERE metric = 'ph') AS a
            ON a.sensor_id = r.sensor_id AND r.timestamp >= a.valid_from
