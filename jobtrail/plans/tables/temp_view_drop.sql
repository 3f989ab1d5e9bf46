SELECT count(*) AS source_rows, true AS dropped, false AS exists_after
FROM staged_rows
