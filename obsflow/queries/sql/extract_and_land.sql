WITH {{requests}},
{{last_replies}}
SELECT lower(city) || '_' || run_date || '.json' AS file_name, city, country,
       CASE WHEN json_type(doc, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc->>'latitude')::DOUBLE END AS latitude,
       coalesce(json_array_length(doc, '$.hourly.time'), 0)::INTEGER AS readings
FROM requests JOIN last_replies USING (location_id, start_date, end_date)
WHERE status < 400 AND doc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY run_no DESC, location_id DESC) = 1
