WITH checked AS (
    SELECT 'repeated_session_polls' AS check_name, row_number() OVER (PARTITION BY session_id, seq) > 1 AS is_bad
    FROM session_polls
    UNION ALL
    SELECT 'repeated_statement_polls', row_number() OVER (PARTITION BY session_id, statement_id, seq) > 1
    FROM statement_polls
    UNION ALL
    SELECT 'repeated_session_logs', row_number() OVER (PARTITION BY session_id, line_no) > 1
    FROM session_logs
    UNION ALL
    SELECT 'late_statement_polls', received_at > ts + INTERVAL 600 SECONDS
    FROM (SELECT DISTINCT * FROM statement_polls)
    UNION ALL
    SELECT 'clock_jumps', coalesce(ts < lag(ts) OVER (PARTITION BY session_id ORDER BY seq), false)
    FROM (SELECT DISTINCT * FROM session_polls)
    UNION ALL
    SELECT 'run_without_config', NOT EXISTS (SELECT * FROM job_configs c WHERE c.config_id = r.config_id)
    FROM client_runs r
    UNION ALL
    SELECT 'statement_without_session', session_id NOT IN (SELECT session_id FROM sessions)
    FROM statements
    UNION ALL
    SELECT 'statement_without_polls', NOT EXISTS (
        SELECT * FROM statement_polls p WHERE p.session_id = s.session_id AND p.statement_id = s.statement_id)
    FROM statements s
    UNION ALL
    SELECT 'log_without_session', session_id NOT IN (SELECT session_id FROM sessions)
    FROM (SELECT DISTINCT session_id FROM session_logs)
    UNION ALL
    SELECT 'bad_session_times', created_at IS NULL OR created_at > seen_at
    FROM sessions
)
SELECT check_name, count(is_bad) AS n_checked, count(*) FILTER (is_bad) AS n_bad
FROM (SELECT unnest(['repeated_session_polls', 'repeated_statement_polls', 'repeated_session_logs',
                     'late_statement_polls', 'clock_jumps', 'run_without_config', 'statement_without_session',
                     'statement_without_polls', 'log_without_session', 'bad_session_times']) AS check_name)
LEFT JOIN checked USING (check_name)
GROUP BY check_name
