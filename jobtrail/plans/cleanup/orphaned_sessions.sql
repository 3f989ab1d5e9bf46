WITH opened AS (
    SELECT session_id, arg_min(run_id, seq) AS run_id, arg_min(ts, seq) AS opened_at,
           count(*) FILTER (lower(state) = 'idle') > 0 AS was_ready
    FROM session_polls
    WHERE phase = 'wait'
    GROUP BY session_id
),
ended AS (
    SELECT session_id FROM session_polls
    WHERE http_status = 404 OR lower(state) IN ('dead', 'error', 'killed', 'shutting_down')
    UNION
    SELECT session_id FROM delete_responses WHERE http_status IN (200, 201, 202, 204, 404)
)
SELECT session_id, run_id, workspace, opened_at,
       CASE WHEN reuse_session IS NOT false THEN 'never_saved'
            WHEN session_id IN (SELECT session_id FROM delete_responses) THEN 'close_failed'
            ELSE 'never_closed' END AS reason
FROM opened
ANTI JOIN ended USING (session_id)
JOIN client_runs USING (run_id)
LEFT JOIN (SELECT config_id, reuse_session FROM job_configs) USING (config_id)
WHERE reuse_session IS false OR NOT was_ready
