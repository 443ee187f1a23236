SELECT time_bucket(INTERVAL 15 MINUTE, requested_at) AS window_start, count(*) AS calls,
       count(*) FILTER (status IS NULL) AS timeouts, count(*) FILTER (status >= 400) AS http_errors,
       count(*) FILTER (status = 429) AS rate_limited,
       avg(elapsed_ms) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM api_responses GROUP BY 1
