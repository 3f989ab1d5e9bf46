WITH RECURSIVE errors AS (
    SELECT DISTINCT * FROM session_logs WHERE string_split(line, ' ')[3] = 'ERROR'
),
openings AS (
    SELECT session_id, min(logged_at) AS opened_at FROM errors GROUP BY session_id
    UNION ALL
    SELECT session_id, min(logged_at)
    FROM openings JOIN errors USING (session_id)
    WHERE logged_at >= opened_at + INTERVAL 600 SECONDS
    GROUP BY session_id
)
SELECT session_id, first(line_no ORDER BY logged_at, line_no) AS line_no, opened_at,
       first(line ORDER BY logged_at, errors.line_no) AS line, count(*) AS n_errors
FROM openings JOIN errors USING (session_id)
WHERE logged_at >= opened_at AND logged_at < opened_at + INTERVAL 600 SECONDS
GROUP BY session_id, opened_at
