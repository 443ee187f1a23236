WITH {{landed}},
{{documents}}
SELECT path, city, count(time) AS readings, min(time) AS first_time, max(time) AS last_time,
       10 * count(time) - count(elevation) - 2 * count(temperature_2m) - count(relative_humidity_2m)
           - count(precipitation) - count(wind_speed_10m) - count(pressure_msl) - count(cloud_cover)
           - count(*) FILTER (wind_speed_10m > 0) - count(*) FILTER (precipitation > -0.1) AS null_cells
FROM usable LEFT JOIN flattened USING (path, city)
GROUP BY path, city
