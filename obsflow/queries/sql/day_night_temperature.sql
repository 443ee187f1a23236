WITH {{readings}},
days AS (SELECT city, date, {{summary_figures}} FROM readings GROUP BY ALL)
SELECT city, avg(daytime_avg_temp) AS daytime, avg(nighttime_avg_temp) AS nighttime,
       row_number() OVER (ORDER BY round(daytime, 9) DESC NULLS LAST, city) AS position
FROM days GROUP BY city
