WITH calls AS (
    SELECT run_id, phase AS stage, ts, http_status FROM (SELECT DISTINCT * FROM session_polls)
    UNION ALL
    SELECT run_id, 'statement', ts, http_status
    FROM (SELECT DISTINCT * FROM statement_polls) JOIN statements USING (session_id, statement_id)
    UNION ALL
    SELECT run_id, 'list', fetched_at, http_status FROM (SELECT DISTINCT * FROM session_pages)
    UNION ALL
    SELECT run_id, 'log', fetched_at, http_status FROM (SELECT DISTINCT * FROM log_pages)
    UNION ALL
    SELECT run_id, 'delete', ts, http_status FROM (SELECT DISTINCT * FROM delete_responses)
),
charged AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts, 1, started_at) OVER (PARTITION BY run_id ORDER BY ts, stage)) AS charge
    FROM calls JOIN client_runs USING (run_id)
)
SELECT run_id, stage, command, count(*) AS n_calls,
       count(*) FILTER (http_status IS NULL OR http_status >= 400 AND http_status <> 404) AS n_errors,
       min(ts) AS first_at, max(ts) AS last_at, CAST(sum(charge) AS BIGINT) AS spent_us
FROM charged
GROUP BY run_id, stage, command
