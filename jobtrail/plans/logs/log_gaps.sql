WITH lengths AS (
    SELECT session_id, line_no + 1 AS expected FROM session_logs
    UNION ALL
    SELECT session_id, CAST((CASE WHEN json_valid(payload) THEN payload END) ->> 'total' AS BIGINT)
    FROM log_pages
    WHERE http_status = 200
),
posts AS (
    SELECT session_id, line_no FROM session_logs
    UNION
    SELECT session_id, max(expected) FROM lengths GROUP BY session_id
),
gaps AS (
    SELECT session_id, lag(line_no, 1, -1) OVER (PARTITION BY session_id ORDER BY line_no) + 1 AS gap_from,
           line_no - 1 AS gap_to
    FROM posts
)
SELECT *, gap_to - gap_from + 1 AS n_missing, (n_missing + 1999) // 2000 AS n_fetches
FROM gaps
WHERE gap_from <= gap_to
