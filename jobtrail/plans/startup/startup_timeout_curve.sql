WITH waits AS (
    SELECT arg_min(ts, seq) AS started_at, arg_max(ts, seq) AS last_at,
           arg_min({'state': lower(state), 'ts': ts}, seq)
               FILTER (lower(state) IN ('idle', 'dead', 'error', 'killed', 'shutting_down')) AS ending
    FROM session_polls
    WHERE phase = 'wait'
    GROUP BY session_id
),
histogram AS (
    SELECT greatest((epoch_us(coalesce(ending.ts, last_at)) - epoch_us(started_at)) // 1000000, 0) AS wait_s,
           count(*) AS n, count(*) FILTER (ending.state = 'idle') AS n_ready,
           count(*) FILTER (ending.state <> 'idle') AS n_terminal, count(*) FILTER (ending IS NULL) AS n_censored
    FROM waits
    GROUP BY wait_s
),
at_risk AS (
    SELECT *, CAST(sum(n) OVER (ORDER BY wait_s DESC) AS BIGINT) AS n_at_risk FROM histogram
),
surviving AS (
    SELECT *, product((n_at_risk - n_ready - n_terminal) / n_at_risk) OVER (ORDER BY wait_s) AS still_waiting
    FROM at_risk
)
SELECT wait_s, n_at_risk, n_ready, n_terminal, n_censored, still_waiting,
       sum(n_ready / n_at_risk * waiting_before) OVER (ORDER BY wait_s) AS ready_share
FROM (SELECT *, lag(still_waiting, 1, 1.0) OVER (ORDER BY wait_s) AS waiting_before FROM surviving)
