WITH readable AS (
    SELECT DISTINCT page_id, run_id, gateway, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM session_pages
    WHERE http_status = 200 AND json_valid(payload)
),
listed AS (
    SELECT page_id, run_id, gateway, fetched_at, unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS pos
    FROM (SELECT *, json_extract(body, '$.sessions[*]') AS items FROM readable)
),
entries AS (
    SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY pos) + 1 AS line_no,
           [coalesce(entry ->> 'id', 'None'), coalesce(entry ->> 'state', ''), coalesce(entry ->> 'kind', ''),
            coalesce(nullif(entry ->> 'appId', ''), entry ->> '$.appInfo.applicationId', ''),
            coalesce(nullif(entry ->> 'owner', ''), entry ->> 'proxyUser', '')] AS texts
    FROM listed
    WHERE json_type(entry) = 'OBJECT'
),
lines AS (
    SELECT * FROM entries
    UNION ALL SELECT DISTINCT page_id, 0, ['ID', 'STATE', 'KIND', 'APPID', 'USER'] FROM entries
    UNION ALL SELECT DISTINCT page_id, 1, ['', '', '', '', ''] FROM entries
),
cells AS (
    SELECT *, CAST(max(length(cell)) OVER (PARTITION BY page_id, place) AS INTEGER) AS width
    FROM (SELECT page_id, line_no, unnest(texts) AS cell, generate_subscripts(texts, 1) AS place FROM lines)
)
SELECT page_id, CAST(line_no AS INTEGER) AS line_no,
       string_agg(rpad(cell, width, CASE WHEN line_no = 1 THEN '-' ELSE ' ' END), '  ' ORDER BY place) AS line
FROM cells
GROUP BY page_id, cells.line_no
UNION ALL
SELECT page_id, 0, 'No sessions.' FROM readable ANTI JOIN entries USING (page_id)
