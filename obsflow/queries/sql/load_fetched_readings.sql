WITH {{readings}},
{{unseen_deliveries}},
loaded AS (
    SELECT * FROM readings
    UNION ALL BY NAME
    SELECT * FROM unseen_deliveries QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY reading_id) = 1
)
SELECT city, min(country) AS country, date, {{summary_figures}}
FROM loaded GROUP BY city, date HAVING count(DISTINCT loaded.country) = 1
