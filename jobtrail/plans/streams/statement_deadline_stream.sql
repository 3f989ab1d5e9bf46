WITH answers AS (
    SELECT session_id, statement_id, ts
    FROM statement_polls
    WHERE ((CASE WHEN json_valid(payload) THEN payload END) ->> 'state')
          IN ('available', 'error', 'dead', 'cancelling', 'cancelled')
)
SELECT session_id, statement_id, run_id,
       min(epoch_us(ts) - epoch_us(submitted_at))
           FILTER (ts BETWEEN submitted_at AND submitted_at + INTERVAL 900 SECONDS) AS latency_us,
       latency_us IS NULL AS overdue
FROM statements LEFT JOIN answers USING (session_id, statement_id)
GROUP BY session_id, statement_id, run_id
