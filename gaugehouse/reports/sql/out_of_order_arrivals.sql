WITH deliveries AS (
    SELECT DISTINCT sensor_id, timestamp, _kafka_topic, _kafka_partition, _kafka_offset
    FROM sensor_raw
    WHERE timestamp <= _ingested_at + INTERVAL 5 MINUTES
), compared AS (
    SELECT sensor_id,
           max(epoch_us(timestamp)) OVER (
               PARTITION BY sensor_id, _kafka_topic, _kafka_partition ORDER BY _kafka_offset
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - epoch_us(timestamp) AS behind
    FROM deliveries
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT sensor_id, count(*) AS deliveries, count(*) FILTER (behind > 0) AS out_of_order,
       greatest(max(behind), 0) / 1e6 AS max_behind_seconds
FROM compared
GROUP BY ALL
