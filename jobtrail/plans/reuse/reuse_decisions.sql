WITH jobs AS (
    SELECT run_id, reuse_session,
           TRY_CAST(regexp_extract(saved_text, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS saved_id
    FROM client_runs LEFT JOIN job_configs USING (config_id)
    WHERE command = 'run'
),
judged AS (
    SELECT run_id, saved_id,
           CASE WHEN NOT reuse_session THEN 'reuse_off'
                WHEN saved_id IS NULL OR saved_id = 0 THEN 'no_saved_id'
                WHEN session_id IS NULL THEN 'not_found'
                WHEN lower(state) IN ('dead', 'error', 'killed', 'shutting_down') THEN 'terminal'
                WHEN state IS DISTINCT FROM 'idle' THEN 'not_idle'
                ELSE 'idle' END AS reason
    FROM jobs LEFT JOIN sessions ON session_id = saved_id
)
SELECT run_id, saved_id, CASE WHEN reason = 'idle' THEN 'attach' ELSE 'create' END AS action, reason,
       reason NOT IN ('idle', 'reuse_off') AS save_new_id
FROM judged
