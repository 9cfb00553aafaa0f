WITH readings AS (
    SELECT * FROM {{message_events}}
    WHERE {{is_valid}}
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, timestamp ORDER BY msg_partition, msg_offset
    ) = 1
)
SELECT * FROM {{minute_metrics}}
