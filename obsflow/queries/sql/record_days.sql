WITH {{readings}},
extremes AS (
    SELECT city, date, unnest(['high', 'low']) AS kind, unnest([1, -1]) AS direction,
           unnest([max(temperature_2m), min(temperature_2m)]) AS temperature
    FROM readings WHERE temperature_2m IS NOT NULL GROUP BY city, date
)
SELECT city, d.date, kind, d.temperature,
       first(e.temperature ORDER BY direction * e.temperature DESC) AS previous_record,
       first(e.date ORDER BY direction * e.temperature DESC, e.date) AS previous_date
FROM extremes d JOIN extremes e USING (city, kind, direction) WHERE e.date < d.date
GROUP BY city, d.date, kind, direction, d.temperature
HAVING count(*) >= 7 AND direction * d.temperature > max(direction * e.temperature)
