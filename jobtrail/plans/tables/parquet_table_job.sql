SELECT CAST(id AS INTEGER) AS id, txt
FROM staged_rows
WHERE id IS NULL OR id BETWEEN -2147483648 AND 2147483647
