-- One row per message and top-level key, with the JSON type and the text of its last value.
SELECT msg_topic, msg_partition, msg_offset, msg_time, entry.key AS field,
       CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
       END AS json_type,
       entry.value ->> '$' AS text
FROM {{json_objects}} AS message, json_each(message.object) AS entry
QUALIFY entry.id = max(entry.id) OVER (PARTITION BY msg_topic, msg_partition, msg_offset, entry.key)
