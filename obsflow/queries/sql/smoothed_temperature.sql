WITH RECURSIVE {{daily_means}},
series AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY city ORDER BY date) AS n FROM daily_means),
smoothed AS (
    SELECT city, n, date, mean, NULL::DOUBLE AS forecast, mean AS level, 0::DOUBLE AS trend FROM series WHERE n = 1
    UNION ALL
    SELECT s.city, s.n, s.date, s.mean, p.level + p.trend AS expected, 0.25 * s.mean + 0.75 * expected AS new_level,
           0.1 * (new_level - p.level) + 0.9 * p.trend
    FROM smoothed p JOIN series s ON s.city = p.city AND s.n = p.n + 1
)
SELECT city, date, mean AS avg_temperature, forecast, level FROM smoothed
