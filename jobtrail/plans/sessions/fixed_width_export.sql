WITH entries AS (
    SELECT row_number() OVER (ORDER BY session_id) + 1 AS line_no,
           [CAST(session_id AS VARCHAR), coalesce(state, ''), coalesce(kind, ''),
            coalesce(nullif(app_id, ''), app_info.application_id, ''),
            coalesce(nullif(owner_name, ''), proxy_user, '')] AS texts
    FROM sessions
),
lines AS (
    SELECT * FROM entries
    UNION ALL SELECT DISTINCT 0, ['ID', 'STATE', 'KIND', 'APPID', 'USER'] FROM entries
    UNION ALL SELECT DISTINCT 1, ['', '', '', '', ''] FROM entries
),
cells AS (
    SELECT *, CAST(max(length(cell)) OVER (PARTITION BY place) AS INTEGER) AS width
    FROM (SELECT line_no, unnest(texts) AS cell, generate_subscripts(texts, 1) AS place FROM lines)
)
SELECT line_no,
       string_agg(rpad(cell, width, CASE WHEN line_no = 1 THEN '-' ELSE ' ' END), '  ' ORDER BY place) AS line
FROM cells
GROUP BY line_no
UNION ALL
SELECT 0, 'No sessions.' WHERE NOT EXISTS (SELECT * FROM sessions)
