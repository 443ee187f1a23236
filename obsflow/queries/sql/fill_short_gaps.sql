WITH {{readings}},
spans AS (
    SELECT city, lag(time) OVER series AS t0, time AS t1, lag(temperature_2m) OVER series AS v0, temperature_2m AS v1
    FROM readings WHERE temperature_2m IS NOT NULL WINDOW series AS (PARTITION BY city ORDER BY time)
),
whole_hours AS (
    SELECT *, date_trunc('hour', t0) + to_hours(unnest(range(1, 7))) AS time
    FROM spans WHERE t1 <= t0 + INTERVAL 6 HOUR
)
SELECT city, time, v0 + (v1 - v0) * (epoch(time - t0) / epoch(t1 - t0)) AS temperature_2m,
       EXISTS (FROM readings r WHERE r.city = h.city AND r.time = h.time) AS had_row
FROM whole_hours h WHERE time < t1
