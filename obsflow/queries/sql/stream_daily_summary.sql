WITH {{first_deliveries}}
SELECT city, date, count(*) AS readings, {{summary_figures}}
FROM first_deliveries GROUP BY ALL
