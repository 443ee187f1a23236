WITH valid AS MATERIALIZED (
    SELECT * FROM locations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
    SELECT a.location_id, b.location_id AS neighbour_id, {{distance_km}} AS distance_km
    FROM valid a JOIN valid b ON a.location_id <> b.location_id
)
SELECT location_id,
       (row_number() OVER (PARTITION BY location_id ORDER BY round(distance_km, 6), neighbour_id))::INTEGER AS position,
       neighbour_id, distance_km
FROM pairs QUALIFY position <= 3
