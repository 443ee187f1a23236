WITH names AS (SELECT name AS city FROM locations UNION SELECT city FROM stored_readings)
SELECT city, city IN (SELECT name FROM locations) AS listed, min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT date_trunc('hour', time)) AS hours_present,
       coalesce(date_diff('hour', date_trunc('hour', min(time)), date_trunc('hour', max(time))) + 1, 0) AS hours_expected,
       CASE WHEN max(time) IS NULL THEN 'no_data'
            WHEN max(time) < (SELECT max(time) FROM stored_readings) - INTERVAL 24 HOUR THEN 'stale'
            ELSE 'current' END AS status
FROM names LEFT JOIN stored_readings USING (city) GROUP BY city
