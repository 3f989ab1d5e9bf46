SELECT count(*) AS c
FROM staged_rows
