WITH removals AS (
    SELECT session_id, run_id AS cleanup_run_id, ts AS deleted_at, workspace AS cleanup_workspace
    FROM delete_responses JOIN client_runs USING (run_id)
    WHERE command = 'clean' AND http_status IN (200, 201, 202, 204)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts, run_id) = 1
),
ends AS (
    SELECT session_id, statement_id, max(ts) AS ended_at FROM statement_polls GROUP BY ALL
)
SELECT session_id, statement_id, run_id, cleanup_run_id, deleted_at,
       epoch_us(deleted_at) - epoch_us(submitted_at) AS running_us,
       coalesce(workspace = cleanup_workspace, false) AS same_workspace
FROM statements JOIN removals USING (session_id) JOIN ends USING (session_id, statement_id)
LEFT JOIN client_runs USING (run_id)
WHERE deleted_at BETWEEN submitted_at AND ended_at
