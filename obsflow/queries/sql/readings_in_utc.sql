-- The zone has been 1 or 2 hours ahead of UTC since 1884, and 82 minutes ahead before that.
WITH moments AS (
    SELECT id, time - to_minutes(shift) AS moment
    FROM (SELECT id, time, unnest([60, 82, 120]) AS shift FROM stored_readings)
    WHERE timezone('Europe/Belgrade', timezone('UTC', moment)) = time
)
SELECT id, city, time, min(moment) AS utc_time, ['skipped', 'normal', 'ambiguous'][count(moment) + 1] AS kind
FROM stored_readings LEFT JOIN moments USING (id) GROUP BY id, city, time
