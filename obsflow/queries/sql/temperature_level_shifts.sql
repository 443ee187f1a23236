WITH {{daily_means}},
candidates AS (
    SELECT city, date AS shift_date,
           avg(mean) OVER (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS mean_before,
           avg(mean) OVER (series ROWS BETWEEN CURRENT ROW AND 13 FOLLOWING) AS mean_after
    FROM daily_means WINDOW series AS (PARTITION BY city ORDER BY date)
    QUALIFY row_number() OVER series BETWEEN 15 AND count(*) OVER (PARTITION BY city) - 13
)
SELECT *, round(mean_after - mean_before, 9) AS shift
FROM candidates QUALIFY row_number() OVER (PARTITION BY city ORDER BY abs(shift) DESC, shift_date) = 1
