WITH placed AS (
    SELECT http_status, time_bucket(INTERVAL 5 MINUTES, ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM (SELECT DISTINCT * FROM statement_polls)
    WHERE received_at <= ts + INTERVAL 600 SECONDS
)
SELECT window_start, count(*) AS n_polls,
       count(*) FILTER (http_status IS NULL OR http_status >= 400 AND http_status <> 404) AS n_errors,
       n_errors >= 2 AND 20 * n_errors >= n_polls AS alarm
FROM placed
GROUP BY window_start
