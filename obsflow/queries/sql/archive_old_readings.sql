SELECT if(time < DATE '2026-09-15', 'archive', 'live') AS tier, date_trunc('month', time)::DATE AS month,
       count(*) AS readings, count(DISTINCT city) AS cities, min(time) AS first_time, max(time) AS last_time
FROM stored_readings GROUP BY ALL
