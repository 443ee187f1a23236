SELECT city, count(*) AS readings,
       quantile_cont(temperature_2m, 0.05) AS p05, quantile_cont(temperature_2m, 0.25) AS p25,
       quantile_cont(temperature_2m, 0.50) AS p50, quantile_cont(temperature_2m, 0.75) AS p75,
       quantile_cont(temperature_2m, 0.95) AS p95
FROM stored_readings WHERE isfinite(temperature_2m) GROUP BY city
