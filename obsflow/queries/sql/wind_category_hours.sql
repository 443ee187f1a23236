WITH {{readings}},
classed AS (SELECT city, {{wind_category}} AS category FROM readings)
SELECT city, count(*) FILTER (category = 'Calm') AS calm, count(*) FILTER (category = 'Light') AS light,
       count(*) FILTER (category = 'Moderate') AS moderate, count(*) FILTER (category = 'Strong') AS strong,
       count(*) FILTER (category = 'Storm') AS storm
FROM classed GROUP BY city
