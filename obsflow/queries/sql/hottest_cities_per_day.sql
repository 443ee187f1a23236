WITH {{daily_means}}
SELECT date, city, settled_mean AS avg_temperature,
       (dense_rank() OVER (PARTITION BY date ORDER BY settled_mean DESC))::INTEGER AS temperature_rank
FROM daily_means QUALIFY temperature_rank <= 10
