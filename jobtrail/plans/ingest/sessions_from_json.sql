WITH readable AS (
    SELECT DISTINCT page_id, run_id, gateway, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM session_pages
    WHERE http_status = 200 AND json_valid(payload)
),
listed AS (
    SELECT page_id, run_id, gateway, fetched_at, unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS pos
    FROM (SELECT *, json_extract(body, '$.sessions[*]') AS items FROM readable)
)
SELECT page_id, CAST(pos AS INTEGER) AS pos, gateway, fetched_at, CAST(entry ->> 'id' AS BIGINT) AS session_id,
       entry ->> 'state' AS state, entry ->> 'kind' AS kind, entry ->> 'appId' AS app_id,
       entry ->> '$.appInfo.applicationId' AS info_app_id, entry ->> 'owner' AS owner_name,
       entry ->> 'proxyUser' AS proxy_user, entry ->> 'proxyUserName' AS proxy_user_name
FROM listed
WHERE json_type(entry) = 'OBJECT'
