WITH {{readings}},
{{deliveries}},
merged AS (
    SELECT id, city, time,
           [s.temperature_2m, s.relative_humidity_2m, s.precipitation, s.wind_speed_10m, s.pressure_msl, s.cloud_cover]
               AS was,
           [arg_max(d.temperature_2m, reading_id), arg_max(d.relative_humidity_2m, reading_id),
            arg_max(d.precipitation, reading_id), arg_max(d.wind_speed_10m, reading_id),
            arg_max(d.pressure_msl, reading_id), arg_max(d.cloud_cover, reading_id)] AS delivered
    FROM readings s JOIN deliveries d USING (city, time) GROUP BY 1, 2, 3, 4
),
corrected AS (SELECT *, [coalesce(delivered[i], was[i]) FOR i IN range(1, 7)] AS m FROM merged)
SELECT id, city, time, m[1] AS temperature_2m, m[2] AS relative_humidity_2m, m[3] AS precipitation,
       m[4] AS wind_speed_10m, m[5] AS pressure_msl, m[6] AS cloud_cover,
       len([i FOR i IN range(1, 7) IF m[i] IS DISTINCT FROM was[i]])::INTEGER AS changed_measures
FROM corrected WHERE m IS DISTINCT FROM was
