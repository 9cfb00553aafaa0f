WITH bronze AS (
    SELECT _kafka_topic AS msg_topic, _kafka_partition AS msg_partition,
           min(_kafka_offset) AS first_offset, max(_kafka_offset) AS last_offset,
           sum(copies)::BIGINT AS copies, count(*) AS present
    FROM {{ingested_offsets}}
    GROUP BY ALL
)
SELECT msg_topic, msg_partition, first_offset, last_offset,
       coalesce(copies, 0) AS row_count,
       coalesce(copies - present, 0) AS repeated,
       coalesce(last_offset - first_offset + 1 - present, 0) AS missing,
       count(msg_offset) FILTER (last_offset IS NULL OR msg_offset > last_offset) AS waiting
FROM bronze FULL JOIN sensor_messages USING (msg_topic, msg_partition)
GROUP BY ALL
