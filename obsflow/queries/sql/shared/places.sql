places AS (
    SELECT * FROM (
        SELECT city, arg_max(latitude, time) AS latitude, arg_max(longitude, time) AS longitude
        FROM stored_readings GROUP BY city
    )
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
