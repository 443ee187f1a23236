readings AS (
    SELECT id, city, country, latitude, longitude, elevation, time, time::DATE AS date, ingested_at,
           {{finite_measures}}
    FROM stored_readings
)
