deliveries AS (
    SELECT reading_id, fetch_id, fetched_at, city, country, latitude, longitude, elevation,
           time, time::DATE AS date,
           {{finite_measures}},
           city IS NULL OR country IS NULL OR latitude IS NULL OR longitude IS NULL OR time IS NULL
               OR length(city) > 100 OR length(country) > 100 AS is_bad
    FROM fetched_readings
)
