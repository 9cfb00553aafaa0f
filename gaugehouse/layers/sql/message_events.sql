-- Every message with the event parsed from it.
WITH payloads AS (SELECT * EXCLUDE (text) FROM {{json_objects}})
SELECT * FROM {{payload_events}}
