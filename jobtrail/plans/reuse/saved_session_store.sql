WITH deciding AS (
    SELECT workspace, run_id, config_id
    FROM client_runs
    WHERE run_id IN (SELECT run_id FROM session_polls WHERE phase = 'wait')
    QUALIFY row_number() OVER (PARTITION BY workspace ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT deciding.workspace, session_id, run_id, ts AS saved_at
FROM deciding JOIN session_polls USING (run_id) LEFT JOIN job_configs USING (config_id)
WHERE phase = 'wait' AND lower(state) = 'idle' AND coalesce(reuse_session, true)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts, session_id) = 1
