SELECT count(*) AS c, true AS dropped, false AS dropped_again
FROM staged_rows
