WITH {{daily_means}}
SELECT d.city, date_trunc('month', d.date)::DATE AS month, count(*)::INTEGER AS matched_days,
       avg(d.mean) AS avg_temperature, avg(e.mean) AS previous_avg_temperature,
       (count(*) FILTER (round(d.mean - e.mean, 9) > 0))::INTEGER AS warmer_days
FROM daily_means d
JOIN daily_means e
  ON e.city = d.city AND year(e.date) = year(d.date) - 1 AND month(e.date) = month(d.date) AND day(e.date) = day(d.date)
GROUP BY 1, 2
