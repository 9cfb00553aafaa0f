SELECT date_trunc('hour', _ingested_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (seconds < 0) AS ahead,
       count(*) FILTER (seconds >= 0 AND seconds < 5) AS within_5s,
       count(*) FILTER (seconds > 300) AS over_5min,
       quantile_cont(seconds, 0.5) AS p50_lag,
       quantile_cont(seconds, 0.95) AS p95_lag,
       quantile_cont(seconds, 0.99) AS p99_lag
FROM (SELECT *, (epoch_us(_ingested_at) - epoch_us(timestamp)) / 1e6 AS seconds FROM sensor_raw)
WHERE timestamp IS NOT NULL
GROUP BY ALL
