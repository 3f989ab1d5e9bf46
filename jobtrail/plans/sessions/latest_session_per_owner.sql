SELECT coalesce(nullif(owner_name, ''), nullif(proxy_user, ''), nullif(proxy_user_name, '')) AS account,
       max(session_id) AS session_id, first(state ORDER BY sessions.session_id DESC) AS state,
       count(*) AS n_sessions
FROM sessions
WHERE account IS NOT NULL
GROUP BY account
