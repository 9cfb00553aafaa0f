-- The silver readings whose clock has not jumped.
SELECT * FROM sensor_clean
WHERE timestamp BETWEEN _processed_at - INTERVAL 7 DAYS AND _processed_at + INTERVAL 5 MINUTES
