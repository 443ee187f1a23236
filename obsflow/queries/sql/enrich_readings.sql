WITH {{deliveries}}
SELECT reading_id, {{enriched_columns}}
FROM deliveries
