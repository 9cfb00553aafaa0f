SELECT sensor_id, timestamp, count(*) AS copies,
       count(DISTINCT _kafka_topic || '/' || _kafka_partition || '/' || _kafka_offset) AS messages,
       count(DISTINCT (temperature, humidity, pressure, ph, location, status)) AS versions,
       [name FOR name IN [
           if(count(DISTINCT [temperature]) > 1, 'temperature', NULL),
           if(count(DISTINCT [humidity]) > 1, 'humidity', NULL),
           if(count(DISTINCT [pressure]) > 1, 'pressure', NULL),
           if(count(DISTINCT [ph]) > 1, 'ph', NULL),
           if(count(DISTINCT [location]) > 1, 'location', NULL),
           if(count(DISTINCT [status]) > 1, 'status', NULL)
       ] IF name IS NOT NULL] AS differing,
       min(_ingested_at) AS first_ingested, max(_ingested_at) AS last_ingested
FROM sensor_raw
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY sensor_id, timestamp
HAVING copies > 1
