WITH {{requests}},
{{last_replies}}
SELECT run_no,
       count(location_id) AS asked,
       count(location_id) FILTER (response_id IS NULL) AS no_reply,
       count(response_id) FILTER (status IS NULL) AS timed_out,
       count(*) FILTER (status >= 400) AS http_errors,
       count(*) FILTER (status < 400 AND doc IS NULL) AS bad_bodies,
       count(*) FILTER (status < 400 AND doc IS NOT NULL) AS succeeded
FROM (SELECT run_no FROM fetch_runs)
LEFT JOIN requests USING (run_no)
LEFT JOIN last_replies USING (location_id, start_date, end_date)
GROUP BY run_no
