WITH {{readings}}
SELECT city, date_trunc('week', r.time)::DATE AS week_start,
       last(country ORDER BY r.time) AS country,
       last(if(isfinite(latitude), latitude, NULL) ORDER BY r.time) AS latitude,
       last(if(isfinite(longitude), longitude, NULL) ORDER BY r.time) AS longitude,
       last(if(isfinite(elevation), elevation, NULL) ORDER BY r.time) AS elevation,
       list(strftime(r.time, '%Y-%m-%dT%H:%M') ORDER BY r.time) AS time,
       list(temperature_2m ORDER BY r.time) AS temperature_2m,
       list(relative_humidity_2m ORDER BY r.time) AS relative_humidity_2m,
       list(precipitation ORDER BY r.time) AS precipitation,
       list(wind_speed_10m ORDER BY r.time) AS wind_speed_10m,
       list(pressure_msl ORDER BY r.time) AS pressure_msl,
       list(cloud_cover ORDER BY r.time) AS cloud_cover
FROM readings r GROUP BY 1, 2
