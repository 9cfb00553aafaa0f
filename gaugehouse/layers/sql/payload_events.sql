-- The rows of `payloads`, with the event columns read from their JSON `object`.
SELECT * EXCLUDE (object, numbers, sent_time),
       object ->> '$.sensor_id' AS sensor_id,
       CASE WHEN json_type(object, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN to_timestamp(sent_time::BIGINT)
            WHEN regexp_matches(sent_time, '^\d{4}-\d\d-\d\d')
            THEN TRY_CAST(sent_time AS TIMESTAMPTZ)
       END AS timestamp,
       numbers[1] AS temperature,
       numbers[2] AS humidity,
       numbers[3] AS pressure,
       numbers[4] AS ph,
       object ->> '$.location' AS location,
       object ->> '$.status' AS status
FROM (
    SELECT *,
           object ->> '$.timestamp' AS sent_time,
           [TRY_CAST(regexp_replace(value::VARCHAR, '^"(NaN|-?Infinity)"$', '\1') AS DOUBLE)
            FOR value IN json_extract(object, ['$.temperature', '$.humidity', '$.pressure', '$.ph'])
           ] AS numbers
    FROM payloads
)
