WITH lines AS (
    SELECT DISTINCT session_id, line_no, line, coalesce(string_split(line, ' ')[3] = 'ERROR', false) AS is_error
    FROM session_logs
),
wanted AS (
    SELECT session_id, unnest(range(line_no - 3, line_no + 4)) AS line_no FROM lines WHERE is_error
),
shown AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY session_id ORDER BY line_no) AS block
    FROM lines SEMI JOIN wanted USING (session_id, line_no)
)
SELECT session_id, line_no, line, is_error, min(line_no) OVER (PARTITION BY session_id, block) AS block_start
FROM shown
