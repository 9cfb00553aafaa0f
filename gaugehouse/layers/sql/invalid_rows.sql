SELECT *, {{failed_checks}} AS reasons FROM sensor_raw WHERE NOT {{is_valid}}
