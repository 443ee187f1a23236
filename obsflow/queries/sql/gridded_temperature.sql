WITH {{daily_means}},
{{places}},
grid AS (SELECT latitude, unnest(range(-180, 180)) AS longitude FROM range(-89, 90) parallels(latitude)),
reach AS (
    SELECT city, b.latitude::INTEGER AS grid_latitude, b.longitude::INTEGER AS grid_longitude,
           {{distance_km}} AS km
    FROM places a JOIN grid b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1 WHERE km <= 100
)
SELECT grid_latitude, grid_longitude, date, count(*)::INTEGER AS cities,
       sum(mean / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS temperature
FROM reach JOIN daily_means USING (city) GROUP BY ALL
