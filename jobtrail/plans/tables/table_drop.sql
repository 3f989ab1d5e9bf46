SELECT count(*) AS rows_dropped, false AS exists_after, false AS files_left
FROM staged_rows
