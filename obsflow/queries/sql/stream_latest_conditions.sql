WITH {{deliveries}}
SELECT city, reading_id, country, time, {{measures}}
FROM deliveries WHERE city IS NOT NULL AND time IS NOT NULL AND temperature_2m IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY time DESC, reading_id DESC) = 1
