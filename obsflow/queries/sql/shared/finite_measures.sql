if(isfinite(temperature_2m), temperature_2m, NULL) AS temperature_2m,
if(isfinite(relative_humidity_2m), relative_humidity_2m, NULL) AS relative_humidity_2m,
if(isfinite(precipitation), precipitation, NULL) AS precipitation,
if(isfinite(wind_speed_10m), wind_speed_10m, NULL) AS wind_speed_10m,
if(isfinite(pressure_msl), pressure_msl, NULL) AS pressure_msl,
if(isfinite(cloud_cover), cloud_cover, NULL) AS cloud_cover
