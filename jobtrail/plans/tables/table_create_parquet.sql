SELECT 1 AS column_no, 'load_id' AS column_name, 'bigint' AS data_type, count(load_id) AS n_values FROM staged_rows
UNION ALL
SELECT 2, 'id', 'bigint', count(id) FROM staged_rows
UNION ALL
SELECT 3, 'txt', 'string', count(txt) FROM staged_rows
