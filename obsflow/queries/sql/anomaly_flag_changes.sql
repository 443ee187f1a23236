WITH {{readings}},
states AS (
    SELECT 'after' AS state, * FROM readings
    UNION ALL
    SELECT 'before', * FROM readings WHERE ingested_at IS NULL OR ingested_at < DATE '2026-10-14'
),
days AS (
    SELECT state, city, date, round(avg(temperature_2m), 9) AS mean
    FROM states WHERE temperature_2m IS NOT NULL GROUP BY ALL
),
flags AS (
    SELECT *, round(abs(mean - round((avg(mean) OVER history)::DECIMAL(38, 9), 2)::DOUBLE), 9)
              > 2 * round((stddev_samp(mean) OVER history)::DECIMAL(38, 9), 2)::DOUBLE AS flag
    FROM days WINDOW history AS (PARTITION BY state, city)
)
SELECT city, date, a.mean AS avg_temperature, b.flag AS was_anomaly, a.flag AS is_anomaly
FROM flags b JOIN flags a USING (city, date)
WHERE b.state = 'before' AND a.state = 'after' AND a.flag IS DISTINCT FROM b.flag
