city, country, latitude, longitude, elevation, time,
time::DATE AS date,
hour(time)::INTEGER AS hour,
dayname(time) AS day_of_week,
month(time)::INTEGER AS month,
year(time)::INTEGER AS year,
hour(time) BETWEEN 6 AND 21 AS is_daytime,
temperature_2m AS temperature_celsius,
temperature_2m * 9 / 5 + 32 AS temperature_fahrenheit,
relative_humidity_2m AS humidity_percent,
precipitation AS precipitation_mm,
CASE WHEN precipitation > 50 THEN 'Extreme' WHEN precipitation > 7.5 THEN 'Heavy'
     WHEN precipitation > 2.5 THEN 'Moderate' WHEN precipitation > 0 THEN 'Light'
     WHEN precipitation > -0.1 THEN 'None' END AS precipitation_category,
wind_speed_10m AS wind_speed_kmh,
{{wind_category}} AS wind_category,
pressure_msl AS pressure_hpa,
cloud_cover AS cloud_cover_percent
