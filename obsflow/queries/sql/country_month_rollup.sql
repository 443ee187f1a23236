WITH {{readings}},
levels AS (
    SELECT unnest(['country_month', 'country', 'month', 'total']) AS level,
           unnest([r.country, r.country, '*', '*']) AS country,
           unnest([strftime(time, '%Y-%m'), '*', strftime(time, '%Y-%m'), '*']) AS month,
           city, temperature_2m, precipitation
    FROM readings r
)
SELECT level, country, month, count(*) AS readings, count(DISTINCT city) AS cities,
       avg(temperature_2m) AS avg_temperature, min(temperature_2m) AS min_temperature,
       max(temperature_2m) AS max_temperature, avg((precipitation > 0)::INTEGER) AS wet_share
FROM levels GROUP BY ALL
