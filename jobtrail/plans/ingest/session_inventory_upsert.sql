WITH readable AS (
    SELECT DISTINCT page_id, run_id, gateway, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM session_pages
    WHERE http_status = 200 AND json_valid(payload)
),
listed AS (
    SELECT page_id, run_id, gateway, fetched_at, unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS pos
    FROM (SELECT *, json_extract(body, '$.sessions[*]') AS items FROM readable)
),
sightings AS (
    SELECT CAST(entry ->> 'id' AS BIGINT) AS session_id, entry, fetched_at
    FROM listed
    WHERE (entry ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
),
changed AS (
    SELECT session_id, CASE WHEN seen_at IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action,
           entry ->> 'state' AS state, entry ->> 'kind' AS kind, entry ->> 'appId' AS app_id,
           entry ->> 'owner' AS owner_name, entry ->> 'proxyUser' AS proxy_user,
           entry ->> 'proxyUserName' AS proxy_user_name, created_at, fetched_at AS seen_at
    FROM sightings LEFT JOIN sessions s USING (session_id)
    WHERE s.seen_at IS NULL OR fetched_at > s.seen_at
)
SELECT * FROM changed
UNION ALL
SELECT session_id, 'kept', state, kind, app_id, owner_name, proxy_user, proxy_user_name, created_at, seen_at
FROM sessions ANTI JOIN changed USING (session_id)
