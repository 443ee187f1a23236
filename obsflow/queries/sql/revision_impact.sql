WITH {{deliveries}},
keys AS (
    SELECT arg_min([{{measures}}], reading_id) AS firsts, arg_max([{{measures}}], reading_id) AS lasts
    FROM deliveries WHERE city IS NOT NULL AND time IS NOT NULL
    GROUP BY city, time HAVING count(DISTINCT reading_id) > 1
),
names AS (SELECT unnest(string_split('{{measures}}', ', ')) AS measure, unnest(range(1, 7)) AS i),
ends AS (SELECT measure, firsts, firsts[i] AS a, lasts[i] AS b FROM names LEFT JOIN keys ON true)
SELECT measure, count(firsts) AS compared,
       count(*) FILTER (a IS NULL AND b IS NOT NULL) AS filled,
       count(*) FILTER (a IS NOT NULL AND b IS NULL) AS lost,
       count(*) FILTER (a <> b) AS changed,
       avg(abs(a - b)) FILTER (a <> b) AS mean_abs_change,
       max(abs(a - b)) FILTER (a <> b) AS max_abs_change
FROM ends GROUP BY measure
