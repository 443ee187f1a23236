WITH {{first_deliveries}},
strong AS (
    SELECT *, if(time < lag(time) OVER (PARTITION BY city ORDER BY time) + INTERVAL 3 HOUR, 0, 1) AS starts
    FROM first_deliveries WHERE wind_speed_10m > 40
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY city ORDER BY time) AS episode FROM strong)
SELECT city, min(time) AS start_time, max(time) AS end_time, count(*) AS readings,
       max(wind_speed_10m) AS peak_wind, peak_wind > 60 AS is_storm
FROM numbered GROUP BY city, episode
