-- Whether a row passes the basic rules.
coalesce(sensor_id IS NOT NULL AND timestamp IS NOT NULL AND humidity BETWEEN 0 AND 100
         AND pressure BETWEEN 800 AND 1100 AND ph BETWEEN 0 AND 14, false)
