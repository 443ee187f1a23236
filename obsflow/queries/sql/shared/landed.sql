landed AS (
    SELECT path, fetch_date, {{json_object}} AS doc
    FROM landed_files WHERE path LIKE '%.json' AND path NOT LIKE '%/%'
)
