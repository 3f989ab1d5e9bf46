WITH current_polls AS (
    SELECT *
    FROM session_polls
    WHERE http_status = 404 OR state <> ''
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq DESC) = 1
)
SELECT session_id, lower(state) AS state, seq, ts AS seen_at
FROM current_polls
ANTI JOIN (SELECT session_id FROM delete_responses WHERE http_status IN (200, 201, 202, 204, 404)) USING (session_id)
WHERE http_status IS DISTINCT FROM 404 AND lower(state) NOT IN ('dead', 'error', 'killed', 'shutting_down')
