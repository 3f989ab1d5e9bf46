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
masked AS (
    SELECT session_id, ts, coalesce(ename, '') AS ename,
           regexp_replace(split_part(coalesce(evalue, ''), chr(10), 1), '''[^'']*''', '?', 'g') AS message
    FROM verdicts
    WHERE outcome = 'failed'
)
SELECT ename, trim(regexp_replace(regexp_replace(message, '[0-9]+', '#', 'g'), ' +', ' ', 'g'), ' ') AS signature,
       count(*) AS n_statements, count(DISTINCT session_id) AS n_sessions, min(ts) AS first_seen,
       max(ts) AS last_seen, rank() OVER (ORDER BY count(*) DESC) AS rank_no
FROM masked
GROUP BY ename, signature
