WITH {{readings}},
{{unseen_deliveries}},
loaded AS (
    SELECT * FROM readings
    UNION ALL BY NAME
    SELECT * FROM unseen_deliveries
    QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY fetched_at >= DATE '2026-10-24', reading_id) = 1
)
SELECT city, date, count(*) AS readings, avg(temperature_2m) AS avg_temperature,
       sum(precipitation) AS total_precipitation
FROM loaded GROUP BY city, date
