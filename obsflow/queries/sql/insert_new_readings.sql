WITH {{unseen_deliveries}}
SELECT reading_id, city, country, latitude, longitude, elevation, time, {{measures}}
FROM unseen_deliveries
QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY reading_id) = 1
