WITH {{first_deliveries}},
spread AS (
    SELECT city, precipitation, date + to_hours(hour(time) // 6 * 6 - unnest([0, 6, 12, 18])) AS window_start
    FROM first_deliveries WHERE precipitation >= 0
)
SELECT city, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS readings,
       sum(precipitation) AS total_mm, max(precipitation) AS peak_mm
FROM spread GROUP BY city, window_start
