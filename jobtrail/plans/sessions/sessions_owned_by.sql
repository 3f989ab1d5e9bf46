SELECT session_id, coalesce(nullif(owner_name, ''), nullif(proxy_user, ''), nullif(proxy_user_name, '')) AS account,
       state
FROM sessions
WHERE account IN (SELECT username FROM job_configs JOIN client_runs USING (config_id) WHERE command = 'logs')
