WITH steps AS (
    SELECT run_id, unnest(range(7)) AS number,
           unnest(['extract', 'transform', 'create_tables', 'load', 'summary', 'quality_check', 'analytics']) AS step
    FROM (SELECT DISTINCT run_id FROM run_log)
),
tallies AS (
    SELECT run_id, number, step, count(*) FILTER (status = 'success') > 0 AS done,
           count(*) FILTER (status = 'failed') AS failed
    FROM steps LEFT JOIN (SELECT DISTINCT run_id, step, status, created_at FROM run_log) USING (run_id, step)
    GROUP BY run_id, number, step
)
SELECT run_id,
       CASE WHEN bool_and(done) THEN 'complete' WHEN arg_min(failed, number) FILTER (NOT done) >= 3 THEN 'gave_up'
            ELSE 'stopped' END AS state,
       arg_min(step, number) FILTER (NOT done) AS resume_step,
       (count(*) FILTER (done))::INTEGER AS steps_done, sum(failed)::BIGINT AS failures
FROM tallies GROUP BY run_id
