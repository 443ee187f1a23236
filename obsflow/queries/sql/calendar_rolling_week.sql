WITH {{readings}},
days AS (SELECT city, date, avg(temperature_2m) AS mean, sum(precipitation) AS rain FROM readings GROUP BY ALL)
SELECT d.city, d.date, count(e.mean)::INTEGER AS days_used,
       round(avg(e.mean)::DECIMAL(38, 9), 2)::DOUBLE AS rolling_avg_7d,
       round(coalesce(sum(e.rain), 0), 6) AS precipitation_7d
FROM days d JOIN days e ON e.city = d.city AND e.date BETWEEN d.date - 6 AND d.date
GROUP BY d.city, d.date
