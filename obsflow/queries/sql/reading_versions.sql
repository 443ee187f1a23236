WITH {{deliveries}},
marked AS (
    SELECT *, [{{measures}}] IS DISTINCT FROM
              lag([{{measures}}]) OVER (PARTITION BY city, time ORDER BY reading_id) AS is_start
    FROM (SELECT DISTINCT city, time, reading_id, {{measures}} FROM deliveries)
    WHERE city IS NOT NULL AND time IS NOT NULL
),
numbered AS (
    SELECT *, (sum(is_start::INTEGER) OVER (PARTITION BY city, time ORDER BY reading_id))::INTEGER AS version
    FROM marked
)
SELECT city, time, version, min(reading_id) AS from_reading_id,
       lead(min(reading_id)) OVER (PARTITION BY city, time ORDER BY version) AS to_reading_id,
       count(*) AS deliveries, {{measures}}
FROM numbered GROUP BY city, time, version, {{measures}}
