WITH owners AS (
    SELECT session_id, submitted_at, max(statement_id) AS statement_id FROM statements GROUP BY ALL
),
owned AS (
    SELECT l.session_id, statement_id, line_no, string_split(line, ' ')[3] AS level
    FROM (SELECT DISTINCT * FROM session_logs) l
    ASOF JOIN owners o ON l.session_id = o.session_id AND l.logged_at >= o.submitted_at
)
SELECT session_id, statement_id, count(line_no) AS n_lines, count(*) FILTER (level = 'WARN') AS n_warn,
       count(*) FILTER (level = 'ERROR') AS n_error, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM statements LEFT JOIN owned USING (session_id, statement_id)
GROUP BY session_id, statement_id
