SELECT fetch_id, count(*) AS row_count,
       count(*) FILTER (city IS NULL OR country IS NULL OR latitude IS NULL OR longitude IS NULL OR time IS NULL)
           AS null_rows,
       count(*) FILTER (length(city) > 100 OR length(country) > 100) AS long_rows,
       null_rows = 0 AND long_rows = 0 AS accepted
FROM fetched_readings GROUP BY fetch_id
