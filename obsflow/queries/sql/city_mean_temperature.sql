WITH {{readings}},
days AS (SELECT city, date, avg(temperature_2m) AS mean FROM readings GROUP BY ALL)
SELECT city, avg(mean) AS avg_temperature,
       row_number() OVER (ORDER BY round(avg(mean), 9) DESC NULLS LAST, city) AS position
FROM days GROUP BY city
