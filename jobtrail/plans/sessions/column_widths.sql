WITH entries AS (
    SELECT [CAST(session_id AS VARCHAR), coalesce(state, ''), coalesce(kind, ''),
            coalesce(nullif(app_id, ''), app_info.application_id, ''),
            coalesce(nullif(owner_name, ''), proxy_user, '')] AS texts
    FROM sessions
)
SELECT column_name, header,
       CAST(greatest(length(header), (SELECT max(length(texts[place])) FROM entries)) AS INTEGER) AS width
FROM (VALUES (1, 'id', 'ID'), (2, 'state', 'STATE'), (3, 'kind', 'KIND'), (4, 'app_id', 'APPID'),
             (5, 'user_name', 'USER')) AS layout (place, column_name, header)
