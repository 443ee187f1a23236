WITH {{landed}},
{{documents}}
SELECT {{enriched_columns}}
FROM flattened ANTI JOIN stored_readings USING (city, time)
WHERE length(city) <= 100 AND length(country) <= 100
QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY fetch_date, path, position) = 1
