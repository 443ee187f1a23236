WITH {{readings}},
totals AS (
    SELECT city, duration_hours, time AS end_time,
           round(sum(precipitation) OVER (
               PARTITION BY city, duration_hours ORDER BY epoch_us(time)
               RANGE BETWEEN duration_hours * 3600000000 - 1 PRECEDING AND CURRENT ROW), 6) AS total_mm
    FROM (SELECT *, unnest([1, 6, 24, 72]) AS duration_hours FROM readings WHERE precipitation >= 0)
)
SELECT city, duration_hours, total_mm, end_time
FROM totals QUALIFY row_number() OVER (PARTITION BY city, duration_hours ORDER BY total_mm DESC, end_time) = 1
