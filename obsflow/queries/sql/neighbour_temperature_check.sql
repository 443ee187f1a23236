WITH {{daily_means}},
{{nearby}}
SELECT d.city, d.date, d.mean AS avg_temperature, count(*)::INTEGER AS neighbours, median(o.mean) AS neighbour_median,
       round(abs(d.mean - median(o.mean)), 6) > 5 AS is_suspect
FROM daily_means d JOIN nearby USING (city) JOIN daily_means o ON o.city = nearby.other AND o.date = d.date
GROUP BY d.city, d.date, d.mean HAVING count(*) >= 2
