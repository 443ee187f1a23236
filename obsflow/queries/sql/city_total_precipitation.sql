WITH {{readings}}
SELECT city, coalesce(sum(precipitation), 0) AS total_precipitation,
       row_number() OVER (ORDER BY round(total_precipitation, 6) DESC, city) AS position
FROM readings GROUP BY city
