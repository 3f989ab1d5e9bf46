WITH lines AS (
    SELECT *, regexp_extract(line, '(?s)^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d (DEBUG|INFO|WARN|ERROR) ([A-Za-z]+): (.*)',
                             ['level', 'logger', 'message']) AS header,
           lag(line_no) OVER (PARTITION BY session_id ORDER BY line_no) AS previous_no
    FROM (SELECT DISTINCT session_id, line_no, logged_at, coalesce(line, '') AS line FROM session_logs)
),
numbered AS (
    SELECT *, max(line_no) FILTER (header.level <> '' OR previous_no IS DISTINCT FROM line_no - 1)
                  OVER (PARTITION BY session_id ORDER BY line_no) AS record_no
    FROM lines
),
bodies AS (
    SELECT session_id, record_no AS line_no, count(*) AS n_lines,
           string_agg(line, chr(10) ORDER BY numbered.line_no) FILTER (numbered.line_no > record_no) AS detail
    FROM numbered
    GROUP BY session_id, record_no
)
SELECT session_id, line_no, logged_at, nullif(header.level, '') AS level, nullif(header.logger, '') AS logger,
       CASE WHEN header.level <> '' THEN header.message ELSE line END AS message, n_lines, detail
FROM lines JOIN bodies USING (session_id, line_no)
