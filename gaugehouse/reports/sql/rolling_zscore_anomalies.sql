SELECT sensor_id, timestamp, temperature,
       avg(temperature) OVER baseline AS baseline_mean,
       stddev_samp(temperature) OVER baseline AS baseline_stddev,
       (temperature - baseline_mean) / baseline_stddev AS zscore
FROM sensor_clean
WHERE isfinite(temperature)
WINDOW baseline AS (
    PARTITION BY sensor_id ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER baseline = 30
    AND min(temperature) OVER baseline < max(temperature) OVER baseline
    AND abs(zscore) > 4
