WITH {{readings}},
classed AS (SELECT city, country, time, {{wind_category}} AS category FROM readings WHERE wind_speed_10m > 0)
SELECT a.country, a.category AS from_category, b.category AS to_category, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.country, a.category) AS probability
FROM classed a JOIN classed b ON b.city = a.city AND b.time = a.time + INTERVAL 1 HOUR
GROUP BY 1, 2, 3
