WITH readable AS (
    SELECT DISTINCT page_id, session_id, first_line, fetched_at,
           from_json((CASE WHEN json_valid(payload) THEN payload END) -> 'log', '["VARCHAR"]') AS lines
    FROM log_pages
    WHERE http_status = 200
),
fetched AS (
    SELECT page_id, session_id, fetched_at, unnest(lines) AS line,
           first_line + generate_subscripts(lines, 1) - 1 AS line_no
    FROM readable
)
SELECT DISTINCT session_id, line_no, line, 'archive' AS origin FROM session_logs
UNION ALL
SELECT session_id, line_no, first(line ORDER BY fetched_at DESC, page_id DESC), 'page'
FROM fetched ANTI JOIN session_logs USING (session_id, line_no)
GROUP BY session_id, line_no
