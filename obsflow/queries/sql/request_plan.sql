WITH {{requests}}
SELECT run_no, location_id, city, latitude, longitude,
       start_date::VARCHAR AS start_date, end_date::VARCHAR AS end_date,
       'temperature_2m,relative_humidity_2m,precipitation,wind_speed_10m,pressure_msl,cloud_cover' AS hourly,
       'Europe/Belgrade' AS timezone
FROM requests
