WITH paused AS (
    SELECT *, started_at > lag(started_at) OVER (PARTITION BY workspace ORDER BY started_at)
                           + INTERVAL 600 SECONDS AS is_new
    FROM client_runs
)
SELECT workspace, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS n_runs,
       count(*) FILTER (command = 'run') AS n_jobs, count(*) FILTER (command = 'clean') AS n_cleanups
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY workspace ORDER BY started_at) AS burst FROM paused)
GROUP BY workspace, burst
