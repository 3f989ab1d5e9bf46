SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY line_no) <= 2000 AS in_head,
       row_number() OVER (PARTITION BY session_id ORDER BY line_no DESC) <= 2000 AS in_tail
FROM (SELECT DISTINCT session_id, line_no, line FROM session_logs)
QUALIFY in_head OR in_tail
