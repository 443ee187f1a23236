WITH present AS (SELECT DISTINCT city, date_trunc('hour', time) AS hour FROM stored_readings),
pairs AS (SELECT city, hour AS later, lag(hour) OVER (PARTITION BY city ORDER BY hour) AS earlier FROM present)
SELECT city, earlier + INTERVAL 1 HOUR AS gap_start, later - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', earlier, later) - 1 AS missing_hours
FROM pairs WHERE missing_hours > 0
