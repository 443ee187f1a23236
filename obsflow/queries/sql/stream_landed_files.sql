WITH {{landed}},
{{documents}}
SELECT city, country, latitude, longitude, elevation, time, {{measures}}, path
FROM flattened
WHERE length(city) <= 100 AND length(country) <= 100
QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY fetch_date, path, position) = 1
