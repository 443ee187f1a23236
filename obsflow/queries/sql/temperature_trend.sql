WITH {{readings}}
SELECT city, date, (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS point_no,
       avg(temperature_2m) AS avg_temperature
FROM readings GROUP BY city, date
