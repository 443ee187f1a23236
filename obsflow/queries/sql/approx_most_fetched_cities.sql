SELECT (row_number() OVER (ORDER BY count(*) DESC, city))::INTEGER AS position, city, count(*) AS estimated_rows,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM fetched_readings WHERE city IS NOT NULL GROUP BY city QUALIFY position <= 10
