WITH {{readings}},
hourly AS (
    SELECT city, hour(time)::INTEGER AS hour, count(*) AS readings, avg(temperature_2m) AS avg_temperature,
           avg(relative_humidity_2m) AS avg_humidity, avg(wind_speed_10m) AS avg_wind_speed
    FROM readings GROUP BY ALL
)
SELECT *, avg_temperature IS NOT NULL
          AND row_number() OVER (PARTITION BY city ORDER BY round(avg_temperature, 9) DESC NULLS LAST, hour) = 1
          AS is_warmest
FROM hourly
