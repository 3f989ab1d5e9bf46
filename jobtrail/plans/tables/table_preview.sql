WITH shown AS (
    SELECT row_number() OVER (ORDER BY load_id, id NULLS FIRST, txt NULLS FIRST) AS row_no,
           list_transform(
               [CAST(load_id AS VARCHAR), coalesce(CAST(id AS VARCHAR), 'NULL'), coalesce(txt, 'NULL')],
               lambda cell: CASE WHEN length(cell) > 20 THEN left(cell, 17) || '...' ELSE cell END
           ) AS cells
    FROM staged_rows
)
SELECT CAST(row_no AS INTEGER) AS row_no, cells[1] AS load_id, cells[2] AS id, cells[3] AS txt
FROM shown
WHERE row_no <= 20
