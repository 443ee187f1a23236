WITH {{readings}},
actual AS (
    SELECT city, date, count(*) AS n, avg(temperature_2m) AS actual_temperature,
           sum(precipitation) AS actual_precipitation
    FROM readings GROUP BY ALL
),
kept AS (
    SELECT id, city, date, if(isfinite(avg_temperature), avg_temperature, NULL) AS stored_temperature,
           if(isfinite(total_precipitation), total_precipitation, NULL) AS stored_precipitation
    FROM stored_summaries
)
SELECT city, date,
       CASE WHEN id IS NULL THEN 'missing' WHEN n IS NULL THEN 'orphaned'
            WHEN abs(stored_temperature - actual_temperature) > 1e-6
              OR abs(stored_precipitation - actual_precipitation) > 1e-6
              OR (stored_temperature IS NULL) <> (actual_temperature IS NULL)
              OR (stored_precipitation IS NULL) <> (actual_precipitation IS NULL) THEN 'stale' END AS finding,
       stored_temperature, actual_temperature, stored_precipitation, actual_precipitation
FROM kept FULL JOIN actual USING (city, date) WHERE finding IS NOT NULL
