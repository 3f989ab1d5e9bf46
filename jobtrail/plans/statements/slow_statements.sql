WITH finished AS (
    SELECT session_id, statement_id, ts, body
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM statement_polls)
    WHERE (body ->> 'state') = 'available'
    QUALIFY row_number() OVER (PARTITION BY session_id, statement_id ORDER BY seq) = 1
),
timed AS (
    SELECT run_id, script_name, submitted_at, epoch_us(ts) - epoch_us(submitted_at) AS runtime_us
    FROM statements JOIN finished USING (session_id, statement_id)
    WHERE ts > submitted_at AND script_name IS NOT NULL
),
histories AS (
    SELECT *, list_sort(list(runtime_us) OVER (PARTITION BY script_name ORDER BY submitted_at, run_id
                                              ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)) AS history
    FROM timed
)
SELECT run_id, script_name, runtime_us, history[(len(history) + 1) // 2] AS usual_us
FROM histories
WHERE len(history) >= 5 AND runtime_us > 3 * usual_us
