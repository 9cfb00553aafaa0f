-- Each topic offset that bronze has, how often, and since when.
SELECT _kafka_topic, _kafka_partition, _kafka_offset,
       count(*) AS copies, min(_ingested_at) AS ingested_at
FROM sensor_raw
WHERE _kafka_topic IS NOT NULL AND _kafka_partition IS NOT NULL AND _kafka_offset IS NOT NULL
GROUP BY ALL
