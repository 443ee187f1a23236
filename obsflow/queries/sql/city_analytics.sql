WITH {{readings}},
hourly AS (SELECT * FROM readings),
{{analytics}}
SELECT * FROM analytics
