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
SELECT session_id, line_no, line, page_id
FROM fetched
QUALIFY row_number() OVER (PARTITION BY session_id, line_no ORDER BY fetched_at DESC, page_id DESC) = 1
