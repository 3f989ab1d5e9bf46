WITH candidates AS (
    SELECT run_id, explicit_id, forced_id,
           coalesce(TRY_CAST(regexp_extract(saved_text, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT),
                    TRY_CAST(regexp_extract(saved_text_alt, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
           ) AS saved_id,
           (SELECT max(session_id) FROM sessions
            WHERE coalesce(nullif(owner_name, ''), nullif(proxy_user, ''), nullif(proxy_user_name, '')) = username
           ) AS latest_id
    FROM client_runs LEFT JOIN job_configs USING (config_id)
    WHERE command = 'logs'
),
resolved AS (
    SELECT run_id, coalesce(explicit_id, forced_id, saved_id, latest_id) AS session_id,
           CASE WHEN explicit_id IS NOT NULL THEN 'explicit' WHEN forced_id IS NOT NULL THEN 'forced'
                WHEN saved_id IS NOT NULL THEN 'saved' WHEN latest_id IS NOT NULL THEN 'latest'
                ELSE 'unresolved' END AS resolved_by
    FROM candidates
),
first_lines AS (
    SELECT *
    FROM (SELECT DISTINCT session_id, line_no, coalesce(line, '') AS line FROM session_logs)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY line_no) <= 2000
),
heads AS (
    SELECT session_id, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_no) AS log_text
    FROM first_lines
    GROUP BY session_id
)
SELECT run_id, r.session_id, resolved_by, s.session_id IS NOT NULL AS found, state,
       coalesce(n_lines, 0) AS n_lines, coalesce(log_text, '') AS log_text
FROM resolved r
LEFT JOIN sessions s ON s.session_id = r.session_id
LEFT JOIN heads h ON h.session_id = r.session_id
