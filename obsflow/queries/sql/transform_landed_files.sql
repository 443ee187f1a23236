WITH {{landed}},
{{documents}}
SELECT path, position, {{enriched_columns}}
FROM flattened
