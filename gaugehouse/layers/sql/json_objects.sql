-- Every message with its payload as text, and as `object` if that is one JSON object.
SELECT *,
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
FROM (SELECT *, try(decode(msg_value)) AS text FROM sensor_messages)
