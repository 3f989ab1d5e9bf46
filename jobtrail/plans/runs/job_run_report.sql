WITH polls AS (
    SELECT session_id, statement_id, seq, ts, body ->> 'state' AS state,
           coalesce(body ->> '$.output.data."text/plain"', '') AS output_text,
           body ->> '$.output.ename' AS ename, body ->> '$.output.evalue' AS evalue
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM statement_polls)
),
verdicts AS (
    SELECT *, CASE WHEN state <> 'available' THEN 'aborted' WHEN ename <> '' OR evalue <> '' THEN 'failed'
                   ELSE 'succeeded' END AS outcome
    FROM polls
    WHERE state IN ('available', 'error', 'dead', 'cancelling', 'cancelled')
    QUALIFY row_number() OVER (PARTITION BY session_id, statement_id ORDER BY seq) = 1
),
configs AS (
    SELECT config_id,
           CASE WHEN len(list_filter(other_keys, lambda k: k LIKE 'gateway.auth.%' OR k LIKE 'gateway.ssl.%'
                                                           OR k LIKE 'spark.%' OR k LIKE 'runner.%')) > 0
                    THEN 'unknown_key'
                WHEN NOT coalesce(endpoint LIKE 'http://%' OR endpoint LIKE 'https://%', false) THEN 'bad_endpoint'
                WHEN lower(auth_method) <> 'basic' THEN 'unsupported_auth'
                WHEN username <> '' AND has_password THEN 'valid'
                ELSE 'missing_credentials' END AS verdict
    FROM job_configs
),
waits AS (
    SELECT run_id, session_id, seq,
           CASE WHEN lower(state) = 'idle' THEN 'not_submitted'
                WHEN lower(state) IN ('dead', 'error', 'killed', 'shutting_down') THEN 'startup_failed'
                WHEN ts > first(ts) OVER (PARTITION BY run_id ORDER BY session_id, seq) + INTERVAL 900 SECONDS
                    THEN 'startup_timeout' END AS ending
    FROM session_polls
    WHERE phase = 'wait'
),
startups AS (
    SELECT run_id, min(session_id) AS waited_for,
           first(ending ORDER BY session_id, seq) FILTER (ending IS NOT NULL) AS ending
    FROM waits
    GROUP BY run_id
)
SELECT run_id,
       CASE WHEN verdict IS DISTINCT FROM 'valid' THEN 'bad_config'
            WHEN submitted_at IS NOT NULL THEN coalesce(outcome, 'pending')
            ELSE coalesce(ending, 'not_submitted') END AS result,
       coalesce(session_id, waited_for) AS session_id,
       CASE WHEN verdict = 'valid' THEN output_text END AS output_text
FROM client_runs
LEFT JOIN configs USING (config_id)
LEFT JOIN statements USING (run_id)
LEFT JOIN verdicts USING (session_id, statement_id)
LEFT JOIN startups USING (run_id)
WHERE command = 'run'
