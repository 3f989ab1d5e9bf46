WITH waits AS (
    SELECT *, epoch_us(ts) - epoch_us(first(ts) OVER (PARTITION BY session_id ORDER BY seq)) AS elapsed_us
    FROM session_polls
    WHERE phase = 'wait'
),
verdicts AS (
    SELECT session_id,
           CASE WHEN lower(state) = 'idle' THEN 'ready'
                WHEN lower(state) IN ('dead', 'error', 'killed', 'shutting_down') THEN 'terminal'
                WHEN elapsed_us > 900000000 THEN 'timeout' END AS outcome,
           seq, elapsed_us
    FROM waits
    WHERE outcome IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq) = 1
)
SELECT session_id, coalesce(outcome, 'pending') AS outcome, seq, elapsed_us
FROM (SELECT DISTINCT session_id FROM waits) LEFT JOIN verdicts USING (session_id)
