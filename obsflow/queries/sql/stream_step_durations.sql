WITH logged AS (SELECT DISTINCT run_id, step, status, created_at FROM run_log WHERE created_at IS NOT NULL)
SELECT s.run_id, s.step, s.created_at AS started_at, e.created_at AS ended_at,
       date_sub('second', s.created_at, e.created_at) AS seconds, coalesce(e.status, 'unfinished') AS outcome
FROM logged s
LEFT JOIN logged e
  ON e.run_id = s.run_id AND e.step = s.step AND e.status IN ('success', 'failed')
 AND e.created_at BETWEEN s.created_at AND s.created_at + INTERVAL 1 HOUR
WHERE s.status = 'started'
QUALIFY row_number() OVER (PARTITION BY s.run_id, s.step, s.created_at ORDER BY e.created_at, e.status) = 1
