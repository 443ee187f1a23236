WITH {{readings}},
wet AS (
    SELECT *, if(time <= lag(time) OVER (PARTITION BY city ORDER BY time) + INTERVAL 6 HOUR, 0, 1) AS starts
    FROM readings WHERE precipitation > 0
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY city ORDER BY time) AS event FROM wet)
SELECT city, min(time) AS start_time, max(time) AS end_time, count(*) AS wet_readings,
       sum(precipitation) AS total_mm, max(precipitation) AS peak_mm,
       CASE WHEN peak_mm <= 2.5 THEN 'Light' WHEN peak_mm <= 7.5 THEN 'Moderate' WHEN peak_mm <= 50 THEN 'Heavy'
            ELSE 'Extreme' END AS peak_category
FROM numbered GROUP BY city, event
