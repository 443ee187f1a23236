{{readings}},
daily_means AS (
    SELECT city, date, avg(temperature_2m) AS mean, round(avg(temperature_2m), 9) AS settled_mean
    FROM readings WHERE temperature_2m IS NOT NULL GROUP BY ALL
)
