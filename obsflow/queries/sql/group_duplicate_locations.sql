WITH RECURSIVE valid AS MATERIALIZED (
    SELECT * FROM locations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
links AS MATERIALIZED (
    SELECT a.location_id AS source, b.location_id AS target
    FROM locations a JOIN locations b
      ON a.country = b.country AND lower(trim(a.name, ' ')) = lower(trim(b.name, ' '))
    UNION
    SELECT a.location_id, b.location_id FROM valid a JOIN valid b ON {{distance_km}} <= 2
),
reached(location_id, member) AS (
    SELECT location_id, location_id FROM locations
    UNION
    SELECT location_id, target FROM reached JOIN links ON source = member
)
SELECT location_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY location_id
