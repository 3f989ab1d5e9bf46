WITH first_lines AS (
    SELECT *
    FROM (SELECT DISTINCT session_id, line_no, coalesce(line, '') AS line FROM session_logs)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY line_no) <= 2000
),
heads AS (
    SELECT session_id, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_no) AS log_text
    FROM first_lines
    GROUP BY session_id
)
SELECT session_id, seen_at IS NOT NULL AS found, state, kind, app_id, owner_name,
       coalesce(n_lines, 0) AS n_lines, coalesce(log_text, '') AS log_text
FROM sessions FULL JOIN heads USING (session_id)
WHERE state IS DISTINCT FROM 'idle'
