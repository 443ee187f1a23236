WITH {{readings}},
dry AS (
    SELECT city, date, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS run
    FROM readings GROUP BY city, date HAVING round(sum(precipitation), 6) < 1
),
runs AS (SELECT city, count(*) AS n, min(date) AS start_date, max(date) AS end_date FROM dry GROUP BY city, run)
SELECT city, (sum(n) OVER own)::INTEGER AS dry_days, (count(*) OVER own)::INTEGER AS spells,
       n::INTEGER AS longest_days, start_date, end_date
FROM runs WINDOW own AS (PARTITION BY city)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY n DESC, start_date) = 1
