SELECT msg_topic, msg_partition, msg_offset, msg_time,
       CASE WHEN msg_value IS NULL THEN 'tombstone'
            WHEN regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN NOT json_valid(text) THEN 'not_json'
            ELSE 'not_object'
       END AS reason,
       msg_value
FROM {{json_objects}}
WHERE object IS NULL
