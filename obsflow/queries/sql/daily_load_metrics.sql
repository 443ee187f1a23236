WITH {{deliveries}},
fates AS (
    SELECT fetched_at::DATE AS fetch_date, city, time, reading_id,
           CASE WHEN fetch_id IN (SELECT fetch_id FROM deliveries WHERE is_bad) THEN 'rejected'
                WHEN EXISTS (FROM stored_readings s WHERE s.city = d.city AND s.time = d.time) THEN 'stored'
                ELSE 'new' END AS fate
    FROM deliveries d
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fate, city, time ORDER BY fetch_date, reading_id) AS arrival FROM fates
)
SELECT fetch_date, count(*) AS received,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'stored') AS already_stored,
       count(*) FILTER (fate = 'new' AND arrival = 1) AS inserted,
       count(*) FILTER (fate = 'new' AND arrival > 1) AS repeated
FROM numbered GROUP BY fetch_date
