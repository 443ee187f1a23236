WITH {{readings}},
limits(measure, low, high) AS (
    VALUES ('temperature_2m', -90, 60), ('relative_humidity_2m', 0, 100), ('precipitation', 0, 400),
           ('wind_speed_10m', 0, 400), ('pressure_msl', 850, 1100), ('cloud_cover', 0, 100)
),
rises AS MATERIALIZED (
    SELECT r.*, round(r.temperature_2m - a.temperature_2m, 6) AS over_earlier,
           round(r.temperature_2m - b.temperature_2m, 6) AS over_later
    FROM readings r
    LEFT JOIN readings a ON a.city = r.city AND a.time = r.time - INTERVAL 1 HOUR
    LEFT JOIN readings b ON b.city = r.city AND b.time = r.time + INTERVAL 1 HOUR
)
SELECT id, measure, 'range' AS rule, city, time, value
FROM (UNPIVOT readings ON {{measures}} INTO NAME measure VALUE value)
JOIN limits USING (measure) WHERE value NOT BETWEEN low AND high
UNION ALL
SELECT id, 'temperature_2m', 'spike', city, time, temperature_2m
FROM rises WHERE over_earlier > 10 AND over_later > 10 OR over_earlier < -10 AND over_later < -10
