WITH readable AS (
    SELECT session_id, first_line,
           from_json((CASE WHEN json_valid(payload) THEN payload END) -> 'log', '["VARCHAR"]') AS lines
    FROM log_pages
    WHERE http_status = 200
),
fetched AS (
    SELECT session_id, first_line + generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line FROM readable
),
errors AS (
    SELECT DISTINCT session_id, line_no FROM session_logs WHERE string_split(line, ' ')[3] = 'ERROR'
),
unfetched AS (
    SELECT * FROM errors
    EXCEPT
    SELECT session_id, line_no FROM fetched WHERE string_split(line, ' ')[3] = 'ERROR'
)
SELECT *
FROM (SELECT session_id, count(*) AS n_errors FROM errors GROUP BY session_id)
JOIN (SELECT session_id, count(*) AS n_unfetched, min(line_no) AS first_unfetched_line_no
      FROM unfetched GROUP BY session_id) USING (session_id)
JOIN (SELECT session_id, max(fetched_at) AS last_fetched_at FROM log_pages GROUP BY session_id) USING (session_id)
