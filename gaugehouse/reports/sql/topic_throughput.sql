WITH counted AS (
    SELECT *,
           count(*) OVER (
               PARTITION BY msg_topic, msg_partition, date_trunc('second', msg_time)
           ) AS in_second,
           count(msg_key) OVER (
               PARTITION BY msg_topic, msg_partition, date_trunc('minute', msg_time), msg_key
           ) AS of_key
    FROM sensor_messages
)
SELECT msg_topic, msg_partition, date_trunc('minute', msg_time) AS minute_start,
       count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
       max(in_second) AS peak_per_second,
       count(DISTINCT msg_key) AS distinct_keys,
       max(of_key) AS top_key_messages
FROM counted
GROUP BY ALL
