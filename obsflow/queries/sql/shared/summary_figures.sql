avg(temperature_2m) AS avg_temperature,
min(temperature_2m) AS min_temperature,
max(temperature_2m) AS max_temperature,
avg(relative_humidity_2m) AS avg_humidity,
sum(precipitation) AS total_precipitation,
avg(wind_speed_10m) AS avg_wind_speed,
max(wind_speed_10m) AS max_wind_speed,
avg(pressure_msl) AS avg_pressure,
avg(cloud_cover) AS avg_cloud_cover,
avg(temperature_2m) FILTER (hour(time) BETWEEN 6 AND 21) AS daytime_avg_temp,
avg(temperature_2m) FILTER (hour(time) NOT BETWEEN 6 AND 21) AS nighttime_avg_temp
