WITH readable AS (
    SELECT DISTINCT page_id, run_id, gateway, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM session_pages
    WHERE http_status = 200 AND json_valid(payload)
),
listed AS (
    SELECT page_id, run_id, gateway, fetched_at, unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS pos
    FROM (SELECT *, json_extract(body, '$.sessions[*]') AS items FROM readable)
),
listings AS (
    SELECT page_id, gateway, fetched_at,
           lag(page_id) OVER (PARTITION BY gateway ORDER BY fetched_at, page_id) AS previous_id
    FROM readable
    WHERE json_type(body, '$.sessions') = 'ARRAY'
),
states AS (
    SELECT page_id, CAST(entry ->> 'id' AS BIGINT) AS session_id,
           first(lower(entry ->> 'state') ORDER BY pos DESC) AS state
    FROM listed
    WHERE (entry ->> 'id') IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT l.page_id, session_id, state FROM listings l JOIN states s ON s.page_id = l.previous_id
),
compared AS (
    SELECT page_id, session_id, e.state AS old_state, s.state AS new_state,
           CASE WHEN e.page_id IS NULL THEN 'appeared' WHEN s.page_id IS NULL THEN 'vanished'
                WHEN e.state IS DISTINCT FROM s.state THEN 'changed' END AS change_kind
    FROM earlier e FULL JOIN states s USING (page_id, session_id)
)
SELECT page_id, session_id, gateway, fetched_at, change_kind, old_state, new_state
FROM compared JOIN listings USING (page_id)
WHERE change_kind IS NOT NULL
