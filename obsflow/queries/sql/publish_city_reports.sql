WITH {{readings}},
summaries AS (SELECT city, date, {{summary_figures}} FROM readings GROUP BY ALL),
winds AS (
    SELECT city, {{wind_category}} AS commonest_wind
    FROM readings WHERE wind_speed_10m > 0 GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, min(wind_speed_10m)) = 1
)
SELECT city, count(*) AS days, avg(avg_temperature) AS avg_temperature, avg(daytime_avg_temp) AS daytime,
       avg(nighttime_avg_temp) AS nighttime, coalesce(sum(total_precipitation), 0) AS total_precipitation,
       commonest_wind
FROM summaries LEFT JOIN winds USING (city) GROUP BY city, commonest_wind
