fields AS (
    SELECT *, doc->>'city' AS city, doc->>'country' AS country,
           json_extract_string(doc, '$.hourly.time[*]') AS times,
           json_extract(doc, ['$.hourly.temperature_2m', '$.hourly.relative_humidity_2m', '$.hourly.precipitation',
                              '$.hourly.wind_speed_10m', '$.hourly.pressure_msl', '$.hourly.cloud_cover']) AS arrays,
           json_extract(doc, ['$.latitude', '$.longitude', '$.elevation']) AS coordinates
    FROM landed
),
documents AS (
    SELECT *, CASE
        WHEN doc IS NULL
          OR json_type(doc, '$.hourly') NOT IN ('OBJECT', 'NULL')
          OR list_bool_or([json_type(a) NOT IN ('ARRAY', 'NULL') FOR a IN arrays || [json_extract(doc, '$.hourly.time')]])
          OR list_bool_or([json_type(t) NOT IN ('VARCHAR', 'NULL')
                           FOR t IN json_extract(doc, ['$.city', '$.country']) || json_extract(doc, '$.hourly.time[*]')])
          OR list_bool_or([json_type(n) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                           FOR n IN coordinates || flatten([json_extract(a, '$[*]') FOR a IN arrays])])
            THEN 'malformed'
        WHEN list_bool_or([value IS NULL FOR value IN json_extract_string(doc, [
                 '$.city', '$.country', '$.latitude', '$.longitude', '$.hourly.time',
                 '$.hourly.temperature_2m', '$.hourly.precipitation', '$.hourly.wind_speed_10m'])])
            THEN 'missing_field'
        WHEN list_bool_or([json_type(a) = 'ARRAY' AND json_array_length(a) <> len(times) FOR a IN arrays])
            THEN 'unequal_lengths'
        WHEN list_bool_or([t IS NULL OR strftime(try_strptime(t, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') IS DISTINCT FROM t
                           FOR t IN times])
            THEN 'bad_time'
        END AS reason
    FROM fields
),
usable AS MATERIALIZED (SELECT * FROM documents WHERE reason IS NULL),
flattened AS (
    SELECT path, fetch_date, city, country,
           coordinates[1]::DOUBLE AS latitude, coordinates[2]::DOUBLE AS longitude, coordinates[3]::DOUBLE AS elevation,
           unnest(range(len(times)))::INTEGER AS position,
           strptime(unnest(times), '%Y-%m-%dT%H:%M') AS time,
           unnest(arrays[1]::DOUBLE[]) AS temperature_2m,
           unnest(arrays[2]::DOUBLE[]) AS relative_humidity_2m,
           unnest(arrays[3]::DOUBLE[]) AS precipitation,
           unnest(arrays[4]::DOUBLE[]) AS wind_speed_10m,
           unnest(arrays[5]::DOUBLE[]) AS pressure_msl,
           unnest(arrays[6]::DOUBLE[]) AS cloud_cover
    FROM usable
)
