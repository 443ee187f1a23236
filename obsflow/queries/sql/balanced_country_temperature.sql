WITH RECURSIVE {{readings}},
fit AS (
    SELECT 0 AS iteration, country, city, date, avg(temperature_2m) AS mean, 0::DOUBLE AS level, 0::DOUBLE AS effect
    FROM readings WHERE temperature_2m IS NOT NULL GROUP BY country, city, date
    UNION ALL
    SELECT iteration + 1, country, city, date, mean, new_level, avg(mean - new_level) OVER (PARTITION BY country, date)
    FROM (SELECT *, avg(mean - effect) OVER (PARTITION BY country, city) AS new_level FROM fit WHERE iteration < 10)
),
fitted AS (SELECT * FROM fit WHERE iteration = 10),
typical AS (
    SELECT country, avg(level) AS typical_level FROM (SELECT DISTINCT country, city, level FROM fitted) GROUP BY country
)
SELECT country, date, count(*) AS cities, avg(mean) AS plain_mean, max(effect + typical_level) AS balanced_mean
FROM fitted JOIN typical USING (country) GROUP BY country, date
