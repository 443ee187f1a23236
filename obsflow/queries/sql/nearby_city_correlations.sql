WITH {{daily_means}},
{{nearby}}
SELECT a.city AS city_a, b.city AS city_b, distance_km, count(*)::INTEGER AS common_days,
       CASE WHEN count(DISTINCT a.settled_mean) > 1 AND count(DISTINCT b.settled_mean) > 1
            THEN corr(a.settled_mean, b.settled_mean) END AS correlation
FROM daily_means a JOIN nearby USING (city) JOIN daily_means b ON b.city = nearby.other AND b.date = a.date
WHERE a.city < b.city GROUP BY 1, 2, 3 HAVING count(*) >= 14
