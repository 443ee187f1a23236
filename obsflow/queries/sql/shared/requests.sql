requests AS (
    SELECT run_no, run_date, location_id, name AS city, country, latitude, longitude,
           CASE mode WHEN 'scheduled' THEN run_date - 6 WHEN 'standalone' THEN run_date - 7
                     ELSE fetch_runs.start_date END AS start_date,
           CASE mode WHEN 'scheduled' THEN run_date WHEN 'standalone' THEN run_date - 1
                     ELSE fetch_runs.end_date END AS end_date
    FROM fetch_runs, locations
)
