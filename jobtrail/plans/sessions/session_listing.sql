SELECT CAST(session_id AS VARCHAR) AS id, coalesce(state, '') AS state, coalesce(kind, '') AS kind,
       coalesce(nullif(app_id, ''), app_info.application_id, '') AS app_id,
       coalesce(nullif(owner_name, ''), proxy_user, '') AS user_name
FROM sessions
