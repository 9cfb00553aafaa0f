-- Whether a row passes the basic rules with the wider pressure range.
sensor_id IS NOT NULL AND timestamp IS NOT NULL AND humidity BETWEEN 0 AND 100
AND pressure BETWEEN 700 AND 1100 AND ph BETWEEN 0 AND 14
