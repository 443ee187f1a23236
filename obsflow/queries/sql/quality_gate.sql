SELECT *, CASE WHEN hourly_rows = 0 THEN 'hourly_empty' WHEN daily_rows = 0 THEN 'daily_empty'
               WHEN cities = 0 THEN 'no_cities' END AS failure
FROM (
    SELECT count(*) AS hourly_rows, (SELECT count(*) FROM stored_summaries) AS daily_rows,
           count(DISTINCT city) AS cities
    FROM stored_readings
)
