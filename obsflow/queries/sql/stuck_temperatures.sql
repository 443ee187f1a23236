WITH {{readings}},
marked AS (
    SELECT *, if(temperature_2m = lag(temperature_2m) OVER series
                 AND time <= lag(time) OVER series + INTERVAL 1 HOUR, 0, 1) AS starts
    FROM readings WINDOW series AS (PARTITION BY city ORDER BY time)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY city ORDER BY time) AS run FROM marked)
SELECT city, min(time) AS start_time, max(time) AS end_time, count(*) AS readings, temperature_2m
FROM runs GROUP BY city, run, temperature_2m HAVING count(*) >= 6
