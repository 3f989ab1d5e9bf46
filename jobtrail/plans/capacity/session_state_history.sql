WITH readings AS (
    SELECT DISTINCT session_id, seq, ts, CASE WHEN http_status = 404 THEN 'gone' ELSE lower(state) END AS reading
    FROM session_polls
),
changes AS (
    SELECT *, reading IS DISTINCT FROM lag(reading) OVER (PARTITION BY session_id ORDER BY seq) AS is_new
    FROM readings
    WHERE reading <> ''
),
periods AS (
    SELECT session_id, period_no, reading AS state, arg_min(ts, seq) AS valid_from, count(*) AS n_polls
    FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY session_id ORDER BY seq) AS period_no FROM changes)
    GROUP BY ALL
)
SELECT session_id, period_no, state, valid_from,
       lead(valid_from) OVER (PARTITION BY session_id ORDER BY period_no) AS valid_to, n_polls
FROM periods
