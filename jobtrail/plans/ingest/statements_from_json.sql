WITH polls AS (
    SELECT DISTINCT session_id, statement_id, seq, ts, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM statement_polls
)
SELECT session_id, statement_id, seq, ts, coalesce(json_type(body) = 'OBJECT', false) AS readable,
       coalesce(body ->> 'state', '') AS state,
       coalesce(body ->> '$.output.data."text/plain"', '') AS output_text,
       body ->> '$.output.ename' AS ename, body ->> '$.output.evalue' AS evalue
FROM polls
