days AS (SELECT city, country, time::DATE AS date, avg(temperature_2m) AS avg_temperature FROM hourly GROUP BY ALL),
described AS (
    SELECT *,
           round((avg(avg_temperature) OVER week)::DECIMAL(38, 9), 2)::DOUBLE AS rolling_avg_7d,
           (dense_rank() OVER (PARTITION BY date ORDER BY round(avg_temperature, 9) DESC NULLS LAST))::INTEGER
               AS temperature_rank,
           round((avg(avg_temperature) OVER history)::DECIMAL(38, 9), 2)::DOUBLE AS city_mean_temp,
           round((stddev_samp(avg_temperature) OVER history)::DECIMAL(38, 9), 2)::DOUBLE AS city_stddev_temp
    FROM days
    WINDOW history AS (PARTITION BY city), week AS (PARTITION BY city ORDER BY date, country ROWS 6 PRECEDING)
),
analytics AS (
    SELECT *, round(abs(avg_temperature - city_mean_temp), 9) > 2 * city_stddev_temp AS is_anomaly FROM described
)
