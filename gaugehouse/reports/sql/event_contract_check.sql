WITH promised(field, promised_type, low, high) AS (
    VALUES ('sensor_id', 'string', NULL, NULL), ('timestamp', 'string', NULL, NULL),
           ('temperature', 'number', NULL, NULL), ('humidity', 'number', 0, 100),
           ('pressure', 'number', 800, 1100), ('ph', 'number', 0, 14),
           ('location', 'string', NULL, NULL), ('status', 'string', NULL, NULL)
), expected AS (
    SELECT msg_topic, msg_partition, msg_offset,
           unnest((SELECT list(field) FROM promised)) AS field
    FROM {{json_objects}}
    WHERE object IS NOT NULL
), fields AS (
    SELECT *, TRY_CAST(text AS DOUBLE) AS number
    FROM expected
    FULL JOIN {{payload_fields}} USING (msg_topic, msg_partition, msg_offset, field)
)
SELECT msg_topic, msg_partition, msg_offset, field,
       CASE WHEN promised_type IS NULL THEN 'extra'
            WHEN json_type IS NULL THEN 'missing'
            WHEN json_type <> promised_type THEN 'type'
            WHEN field = 'timestamp' AND NOT (
                     regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                             || '(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)', 'i')
                     AND TRY_CAST(text[:10] AS DATE) IS NOT NULL) THEN 'format'
            WHEN json_type = 'number' AND (NOT isfinite(number) OR number NOT BETWEEN low AND high)
                THEN 'range'
            WHEN field = 'status' AND text NOT IN ('active', 'degraded', 'offline') THEN 'enum'
       END AS rule
FROM fields LEFT JOIN promised USING (field)
WHERE rule IS NOT NULL
UNION ALL
SELECT msg_topic, msg_partition, msg_offset, '', 'not_object'
FROM {{json_objects}}
WHERE object IS NULL
