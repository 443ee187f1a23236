{{places}},
nearby AS (
    SELECT a.city, b.city AS other, {{distance_km}} AS distance_km
    FROM places a JOIN places b ON a.city <> b.city WHERE distance_km <= 50
)
