WITH polls AS (
    SELECT session_id, statement_id, seq, ts, http_status, coalesce(http_status >= 400, true) AS is_unanswered,
           CASE WHEN (body ->> 'state') IN ('error', 'dead', 'cancelling', 'cancelled') THEN 'aborted'
                WHEN (body ->> 'state') IS DISTINCT FROM 'available' THEN NULL
                WHEN (body ->> '$.output.ename') <> '' OR (body ->> '$.output.evalue') <> '' THEN 'failed'
                ELSE 'succeeded' END AS outcome
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM statement_polls)
),
last_looks AS (
    SELECT *, arg_min(outcome, seq) OVER (PARTITION BY session_id, statement_id) AS first_outcome
    FROM polls
    WHERE is_unanswered OR outcome IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, statement_id ORDER BY seq) = 1
)
SELECT session_id, statement_id, seq, ts AS interrupted_at, http_status,
       coalesce(first_outcome, 'unknown') AS later_outcome
FROM last_looks
WHERE is_unanswered
