WITH {{readings}}
SELECT city, country, date, count(*) AS readings, {{summary_figures}}
FROM readings GROUP BY ALL
