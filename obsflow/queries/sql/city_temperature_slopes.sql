WITH {{daily_means}},
points AS (SELECT city, date - min(date) OVER (PARTITION BY city) AS x, settled_mean AS y FROM daily_means)
SELECT city, count(*)::INTEGER AS days, regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS start_temperature,
       if(count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM points GROUP BY city HAVING count(*) >= 3
