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
settled AS (
    SELECT run_id, workspace, coalesce(script_name, '') AS script_name, submitted_at, outcome = 'succeeded' AS good
    FROM statements JOIN verdicts USING (session_id, statement_id) JOIN client_runs USING (run_id)
),
numbered AS (
    SELECT *, count(*) FILTER (good) OVER (
               PARTITION BY workspace, script_name ORDER BY submitted_at DESC, run_id DESC) AS streak
    FROM settled
)
SELECT first(run_id ORDER BY submitted_at, run_id) AS first_run_id, workspace, script_name,
       min(submitted_at) AS started_at, count(*) FILTER (NOT good) AS n_failures,
       max(run_id) FILTER (good) AS recovered_run_id,
       epoch_us(max(submitted_at) FILTER (good)) - epoch_us(min(submitted_at)) AS recovery_us
FROM numbered
GROUP BY workspace, script_name, streak
HAVING n_failures > 0
