WITH {{readings}},
highs AS (SELECT city, date, max(temperature_2m) AS high FROM readings WHERE temperature_2m IS NOT NULL GROUP BY ALL),
thresholds AS (SELECT city, list(high ORDER BY high)[(9 * count(*) + 9) // 10] AS threshold FROM highs GROUP BY city),
hot AS (
    SELECT *, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS run
    FROM highs JOIN thresholds USING (city) WHERE high > threshold
)
SELECT city, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS days,
       max(high) AS peak_temperature, threshold
FROM hot GROUP BY city, run, threshold HAVING count(*) >= 3
