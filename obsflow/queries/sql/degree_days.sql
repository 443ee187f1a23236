WITH {{readings}},
daily AS (
    SELECT city, date, avg(temperature_2m) AS mean, min(temperature_2m) AS low
    FROM readings WHERE temperature_2m IS NOT NULL GROUP BY ALL
)
SELECT city, date_trunc('month', date)::DATE AS month, count(*)::INTEGER AS days,
       sum(greatest(18 - mean, 0)) AS heating_degree_days, sum(greatest(mean - 18, 0)) AS cooling_degree_days,
       (count(*) FILTER (low < 0))::INTEGER AS frost_days
FROM daily GROUP BY 1, 2
