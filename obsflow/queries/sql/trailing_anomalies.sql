WITH {{daily_means}},
baselines AS (
    SELECT d.city, d.date, d.settled_mean AS avg_temperature, count(e.date)::INTEGER AS baseline_days,
           if(baseline_days >= 7, round(avg(e.settled_mean)::DECIMAL(38, 9), 2)::DOUBLE, NULL) AS baseline_mean,
           if(baseline_days >= 7, round(stddev_samp(e.settled_mean)::DECIMAL(38, 9), 2)::DOUBLE, NULL) AS baseline_stddev
    FROM daily_means d LEFT JOIN daily_means e ON e.city = d.city AND e.date BETWEEN d.date - 30 AND d.date - 1
    GROUP BY 1, 2, 3
)
SELECT *, round(abs(avg_temperature - baseline_mean), 9) > 2 * baseline_stddev AS is_anomaly FROM baselines
