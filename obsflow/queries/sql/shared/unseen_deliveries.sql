{{deliveries}},
unseen_deliveries AS (
    SELECT * FROM deliveries ANTI JOIN stored_readings USING (city, time)
    WHERE fetch_id NOT IN (SELECT fetch_id FROM deliveries WHERE is_bad)
)
