SELECT count(*) AS hourly_rows, count(DISTINCT (city, time::DATE)) AS daily_rows, count(DISTINCT city) AS cities,
       min(time)::DATE AS first_date, max(time)::DATE AS last_date
FROM stored_readings
