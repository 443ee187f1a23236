WITH split AS (
    SELECT line_id, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts
    FROM snapshot_lines
    WHERE snapshot = (SELECT snapshot FROM snapshot_lines ORDER BY modified_at DESC, snapshot DESC LIMIT 1)
),
texts AS (
    SELECT line_id, [nullif(if(p LIKE '"%"', replace(p[2:-2], '""', '"'), p), '') FOR p IN parts] AS f
    FROM split WHERE len(parts) = 21
),
typed AS (
    SELECT line_id, f,
           f[8] AS city, f[9] AS country, try_cast(f[10] AS DOUBLE) AS latitude,
           try_cast(f[11] AS DOUBLE) AS longitude, try_cast(f[12] AS DOUBLE) AS elevation,
           try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS time, try_strptime(f[13], '%Y-%m-%d')::DATE AS date,
           try_cast(f[14] AS INTEGER) AS hour, f[15] AS day_of_week, try_cast(f[16] AS INTEGER) AS month,
           try_cast(f[17] AS INTEGER) AS year,
           CASE lower(f[18]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_daytime,
           [if(isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) FOR text IN f] AS n
    FROM texts
)
SELECT city, country, latitude, longitude, elevation, time, date, hour, day_of_week, month, year, is_daytime,
       n[2] AS temperature_celsius, n[19] AS temperature_fahrenheit, n[3] AS humidity_percent,
       n[4] AS precipitation_mm, f[21] AS precipitation_category, n[5] AS wind_speed_kmh, f[20] AS wind_category,
       n[6] AS pressure_hpa, n[7] AS cloud_cover_percent
FROM typed ANTI JOIN stored_readings USING (city, time)
WHERE list_bool_and([f[i] IS NULL OR try_cast(f[i] AS DOUBLE) IS NOT NULL FOR i IN [2, 3, 4, 5, 6, 7, 12, 19]])
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND time IS NOT NULL AND date IS NOT NULL
  AND hour IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL AND is_daytime IS NOT NULL
  AND length(city) <= 100 AND length(country) <= 100 AND length(day_of_week) <= 20
  AND coalesce(length(f[20]), 0) <= 20 AND coalesce(length(f[21]), 0) <= 20
QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY line_id) = 1
