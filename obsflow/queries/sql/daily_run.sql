WITH {{readings}},
{{last_replies}},
landed AS (
    SELECT lower(name) AS path, end_date AS fetch_date,
           json_merge_patch(doc, json_object('city', name, 'country', country)) AS doc
    FROM locations JOIN last_replies USING (location_id)
    WHERE start_date = DATE '2026-10-20' AND end_date = DATE '2026-10-26'
      AND status < 400 AND last_replies.doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY location_id DESC) = 1
),
{{documents}},
hourly AS (
    SELECT city, country, time, temperature_2m FROM readings
    UNION ALL
    SELECT city, country, time, temperature_2m
    FROM flattened ANTI JOIN readings USING (city, time)
    WHERE length(city) <= 100 AND length(country) <= 100
    QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY position) = 1
),
{{analytics}}
SELECT * FROM analytics
