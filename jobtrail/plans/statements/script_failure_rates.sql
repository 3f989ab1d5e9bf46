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
daily AS (
    SELECT coalesce(script_name, '') AS script_name, CAST(submitted_at AS DATE) AS utc_day,
           count(*) AS n_submitted, count(outcome) AS n_settled, count(*) FILTER (outcome <> 'succeeded') AS n_bad
    FROM statements LEFT JOIN verdicts USING (session_id, statement_id)
    GROUP BY 1, 2
)
SELECT *, (SELECT sum(n_bad) / nullif(sum(n_settled), 0) FROM daily w
           WHERE w.script_name = d.script_name AND w.utc_day BETWEEN d.utc_day - 6 AND d.utc_day) AS bad_rate_7d
FROM daily d
