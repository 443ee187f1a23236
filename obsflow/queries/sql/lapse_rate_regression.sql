WITH {{readings}},
points AS (
    SELECT date, avg(temperature_2m) AS y, avg(abs(latitude)) AS a, avg(elevation / 1000) AS b
    FROM readings WHERE temperature_2m IS NOT NULL AND isfinite(latitude) AND isfinite(elevation) GROUP BY city, date
),
fits AS (
    SELECT date, count(*) AS cities, avg(y) AS mean_y, avg(a) AS mean_a, avg(b) AS mean_b,
           if(max(a) - min(a) >= 1e-6 AND max(b) - min(b) >= 1e-6 AND abs(corr(a, b)) <= 0.999,
              1 - pow(corr(a, b), 2), NULL) AS unshared,
           (regr_slope(y, a) - regr_slope(y, b) * regr_slope(b, a)) / unshared AS per_degree_latitude,
           (regr_slope(y, b) - regr_slope(y, a) * regr_slope(a, b)) / unshared AS per_km_elevation
    FROM points GROUP BY date HAVING count(*) >= 4
)
SELECT date, cities, mean_y - per_degree_latitude * mean_a - per_km_elevation * mean_b AS intercept,
       per_degree_latitude, per_km_elevation
FROM fits
