SELECT CAST(id AS BIGINT) AS id, value,
       (SELECT count(*) FROM sessions WHERE lower(state) = value) AS n_sessions
FROM (VALUES (1, 'idle'), (2, 'dead'), (3, 'error'), (4, 'killed'), (5, 'shutting_down')) AS wanted (id, value)
