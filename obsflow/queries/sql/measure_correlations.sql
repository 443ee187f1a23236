WITH {{readings}},
labels AS (
    SELECT unnest(['Temperature', 'Humidity', 'Precipitation', 'Wind Speed', 'Pressure', 'Cloud Cover']) AS label,
           unnest(range(1, 7)) AS number
),
paired AS (
    SELECT a.label AS measure_a, b.label AS measure_b, measures[a.number] AS x, measures[b.number] AS y
    FROM (labels a JOIN labels b ON true) LEFT JOIN (SELECT [{{measures}}] AS measures FROM readings) ON true
)
SELECT measure_a, measure_b, count(x + y) AS pairs,
       CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
            THEN corr(x, y) END AS correlation
FROM paired GROUP BY measure_a, measure_b
