WITH {{readings}},
{{first_deliveries}},
baselines AS (
    SELECT city, hour(time) AS hour, round(avg(temperature_2m)::DECIMAL(38, 9), 2)::DOUBLE AS baseline_mean,
           round(stddev_samp(temperature_2m)::DECIMAL(38, 9), 2)::DOUBLE AS baseline_stddev
    FROM readings GROUP BY 1, 2 HAVING count(temperature_2m) >= 7
)
SELECT d.city, time, reading_id, temperature_2m, baseline_mean, baseline_stddev
FROM first_deliveries d JOIN baselines b ON b.city = d.city AND b.hour = hour(d.time)
WHERE round(abs(temperature_2m - baseline_mean), 9) > 2 * baseline_stddev
