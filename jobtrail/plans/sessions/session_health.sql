SELECT session_id,
       CASE WHEN lower(state) = 'idle' THEN 'ready'
            WHEN lower(state) IN ('dead', 'error', 'killed', 'shutting_down') THEN 'terminal'
            ELSE 'pending' END AS health,
       coalesce(state = 'idle', false) AS is_idle
FROM sessions
