WITH logged AS (
    SELECT run_id, step, status, created_at, max(rows_affected) AS affected
    FROM run_log GROUP BY ALL
)
SELECT created_at::DATE AS date, step,
       count(*) FILTER (status = 'started') AS attempts,
       count(*) FILTER (status = 'success') AS successes,
       count(*) FILTER (status = 'failed') AS failures,
       coalesce(sum(affected) FILTER (status = 'success'), 0)::BIGINT AS rows_affected
FROM logged GROUP BY 1, 2
