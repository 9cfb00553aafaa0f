WITH points AS (
    SELECT sensor_id, ph,
           (epoch_us(timestamp) - min(epoch_us(timestamp)) OVER (PARTITION BY sensor_id)) / 86400e6
               AS days
    FROM {{plausible_readings}}
    WHERE isfinite(ph) AND status = 'active'
)
SELECT sensor_id, count(*) AS readings, regr_intercept(ph, days) AS start_ph,
       if(min(ph) < max(ph), regr_slope(ph, days), 0) AS drift_per_day,
       if(min(ph) < max(ph), regr_r2(ph, days), NULL) AS r_squared
FROM points
GROUP BY ALL
HAVING readings >= 10
