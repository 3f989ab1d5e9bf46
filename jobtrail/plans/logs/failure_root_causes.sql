WITH logged AS (
    SELECT session_id,
           coalesce(arg_max(split_part(substr(line, 12), ':', 1), line_no) FILTER (starts_with(line, 'Caused by: ')),
                    '(no cause)') AS deepest
    FROM session_logs
    GROUP BY session_id
)
SELECT coalesce(deepest, '(no log)') AS cause, count(*) AS n_sessions,
       count(*) FILTER (lower(state) = 'dead') AS n_dead, count(*) FILTER (lower(state) = 'error') AS n_error,
       count(*) FILTER (lower(state) = 'killed') AS n_killed, max(session_id) AS example_session_id,
       count(*) / sum(count(*)) OVER () AS share
FROM sessions LEFT JOIN logged USING (session_id)
WHERE lower(state) IN ('dead', 'error', 'killed')
GROUP BY cause
