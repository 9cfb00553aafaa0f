WITH grains AS (SELECT *, unnest(['hour', 'day']) AS grain FROM sensor_metrics_1min),
     scopes AS (SELECT *, unnest(['sensor', 'location', 'fleet']) AS scope FROM grains)
SELECT grain, scope, date_trunc(grain, window_start) AS period_start,
       CASE scope WHEN 'sensor' THEN sensor_id WHEN 'location' THEN location END AS member,
       sum(event_count)::BIGINT AS event_count,
       sum(active_count)::BIGINT AS active_count,
       min(min_temperature) FILTER (isfinite(min_temperature)) AS min_temperature,
       max(max_temperature) FILTER (isfinite(max_temperature)) AS max_temperature,
       sum(avg_humidity * event_count) FILTER (isfinite(avg_humidity))
           / nullif(sum(event_count) FILTER (isfinite(avg_humidity)), 0) AS avg_humidity
FROM scopes
GROUP BY 1, 2, 3, 4
