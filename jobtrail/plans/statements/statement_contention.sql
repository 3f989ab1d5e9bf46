WITH spans AS (
    SELECT session_id, statement_id, submitted_at, max(ts) AS ended_at
    FROM statements JOIN statement_polls USING (session_id, statement_id)
    GROUP BY ALL
)
SELECT s.session_id, s.statement_id, count(o.ended_at) AS n_ahead, max(o.ended_at) AS clear_at
FROM statements s
LEFT JOIN spans o ON o.session_id = s.session_id AND o.ended_at > s.submitted_at
                 AND (o.submitted_at, o.statement_id) < (s.submitted_at, s.statement_id)
GROUP BY s.session_id, s.statement_id
