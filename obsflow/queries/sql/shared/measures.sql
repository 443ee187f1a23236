temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m, pressure_msl, cloud_cover
