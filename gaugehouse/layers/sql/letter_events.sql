-- Every dead letter with the event parsed from it.
WITH payloads AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS object FROM dead_letters
)
SELECT * FROM {{payload_events}}
