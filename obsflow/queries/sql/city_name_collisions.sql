WITH spellings AS (
    SELECT city, country, lower(trim(city, ' ')) AS folded_name, count(DISTINCT reading_id) AS readings
    FROM fetched_readings WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY city, country
)
SELECT city, country, folded_name, (count(*) OVER same)::INTEGER AS variants,
       (count(DISTINCT country) OVER same)::INTEGER AS countries, readings
FROM spellings WINDOW same AS (PARTITION BY folded_name) QUALIFY variants > 1
