WITH {{readings}},
fresh AS (
    SELECT city, min(country) AS country, date, {{summary_figures}}
    FROM readings GROUP BY city, date HAVING count(DISTINCT readings.country) = 1
)
SELECT fresh.* REPLACE (coalesce(stored.country, fresh.country) AS country),
       if(stored.id IS NULL, 'inserted', 'updated') AS action
FROM fresh LEFT JOIN stored_summaries stored USING (city, date)
UNION ALL BY NAME
SELECT * EXCLUDE (id, computed_at), 'kept' AS action
FROM stored_summaries ANTI JOIN fresh USING (city, date)
