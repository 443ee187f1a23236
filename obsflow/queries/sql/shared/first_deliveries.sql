{{deliveries}},
first_deliveries AS (
    SELECT * FROM deliveries
    WHERE city IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY reading_id) = 1
)
