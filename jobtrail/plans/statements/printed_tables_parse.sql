WITH finished AS (
    SELECT session_id, statement_id, ts, body
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM statement_polls)
    WHERE (body ->> 'state') = 'available'
    QUALIFY row_number() OVER (PARTITION BY session_id, statement_id ORDER BY seq) = 1
),
lines AS (
    SELECT session_id, statement_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS place
    FROM (SELECT *, string_split(body ->> '$.output.data."text/plain"', chr(10)) AS texts FROM finished)
),
grid_lines AS (
    SELECT *, dense_rank() OVER (PARTITION BY session_id, statement_id ORDER BY others_before) AS grid_no
    FROM (SELECT *, place - row_number() OVER (PARTITION BY session_id, statement_id ORDER BY place) AS others_before
          FROM lines WHERE left(line, 1) IN ('+', '|'))
),
cell_lines AS (
    SELECT session_id, statement_id, grid_no, cells, row_number() OVER grid - 1 AS row_no,
           first(cells) OVER grid AS header
    FROM (SELECT *, string_split(line, '|')[2:-2] AS cells FROM grid_lines WHERE line LIKE '|%|')
    WINDOW grid AS (PARTITION BY session_id, statement_id, grid_no ORDER BY place)
)
SELECT session_id, statement_id, CAST(grid_no AS INTEGER) AS grid_no, CAST(row_no AS INTEGER) AS row_no,
       CAST(generate_subscripts(cells, 1) AS INTEGER) AS col_no, trim(unnest(header), ' ') AS column_name,
       unnest(list_transform(cells, lambda cell: nullif(trim(cell, ' '), 'NULL'))) AS cell
FROM cell_lines
WHERE row_no > 0 AND len(cells) = len(header)
