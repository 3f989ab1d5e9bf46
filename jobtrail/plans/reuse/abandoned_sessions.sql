WITH abandoned AS (
    SELECT session_id, count(*) AS n_abandoned, max(ts) AS abandoned_at
    FROM (SELECT DISTINCT * FROM session_polls)
    WHERE phase = 'attach' AND state <> 'idle' AND lower(state) NOT IN ('dead', 'error', 'killed', 'shutting_down')
    GROUP BY session_id
),
followed AS (
    SELECT *,
           (SELECT count(*) FROM statements s
            WHERE s.session_id = a.session_id AND submitted_at > abandoned_at) AS n_later_statements,
           (SELECT min(ts) FROM delete_responses d
            WHERE d.session_id = a.session_id AND ts >= abandoned_at
              AND http_status IN (200, 201, 202, 204, 404)) AS removed_at
    FROM abandoned a
)
SELECT *, n_later_statements = 0 AND removed_at IS NULL AS leaked
FROM followed
