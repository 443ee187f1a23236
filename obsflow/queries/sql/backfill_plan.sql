WITH {{readings}},
wanted AS (SELECT DISTINCT name AS city, DATE '2026-08-22' + unnest(range(60))::INTEGER AS date FROM locations),
incomplete AS (
    SELECT city, date, 24 - count(DISTINCT hour(time)) FILTER (temperature_2m IS NOT NULL) AS missing
    FROM wanted LEFT JOIN readings USING (city, date) GROUP BY city, date HAVING missing > 0
),
runs AS (SELECT *, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS run FROM incomplete),
cut AS (SELECT *, (row_number() OVER (PARTITION BY city, run ORDER BY date) - 1) // 7 AS piece FROM runs)
SELECT city, min(date) AS start_date, max(date) AS end_date, sum(missing)::INTEGER AS missing_hours
FROM cut GROUP BY city, run, piece
