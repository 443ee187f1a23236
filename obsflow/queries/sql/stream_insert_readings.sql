WITH {{deliveries}}
SELECT reading_id, {{enriched_columns}}
FROM deliveries ANTI JOIN stored_readings USING (city, time)
WHERE NOT is_bad
QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY reading_id) = 1
