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
)
SELECT session_id, statement_id, coalesce(outcome, 'pending') AS outcome, seq, ts AS decided_at,
       output_text, ename, evalue
FROM (SELECT DISTINCT session_id, statement_id FROM statement_polls)
LEFT JOIN verdicts USING (session_id, statement_id)
