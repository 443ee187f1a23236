WITH {{requests}},
{{last_replies}},
asked AS (
    SELECT location_id, coalesce(status < 400 AND doc IS NOT NULL, false) AS succeeded,
           start_date + unnest(range(end_date - start_date + 1))::INTEGER AS date
    FROM requests LEFT JOIN last_replies USING (location_id, start_date, end_date)
    WHERE status IS NULL OR status NOT BETWEEN 400 AND 499 OR status IN (408, 429)
),
lost AS (
    SELECT location_id, date, count(*) AS attempts,
           date - (row_number() OVER (PARTITION BY location_id ORDER BY date))::INTEGER AS run
    FROM asked GROUP BY location_id, date HAVING NOT bool_or(succeeded)
),
cut AS (SELECT *, (row_number() OVER (PARTITION BY location_id, run ORDER BY date) - 1) // 7 AS piece FROM lost)
SELECT location_id, min(date) AS start_date, max(date) AS end_date, max(attempts) AS failed_attempts
FROM cut GROUP BY location_id, run, piece
