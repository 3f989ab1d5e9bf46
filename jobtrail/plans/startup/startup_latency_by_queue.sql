WITH waits AS (
    SELECT session_id, arg_min(ts, seq) AS started_at,
           arg_min({'state': lower(state), 'ts': ts}, seq)
               FILTER (lower(state) IN ('idle', 'dead', 'error', 'killed', 'shutting_down')) AS ending
    FROM session_polls
    WHERE phase = 'wait'
    GROUP BY session_id
),
configs AS (
    SELECT *, list_filter(extra_conf, lambda entry: entry.conf_key = 'spark.yarn.queue')[-1] AS override,
           coalesce(CASE WHEN override IS NULL THEN queue ELSE override['conf_value'] END, 'default') AS real_queue
    FROM job_configs
),
latencies AS (
    SELECT real_queue AS queue, count(*) AS n_sessions, count(*) FILTER (ending.state = 'idle') AS n_ready,
           list_sort(list(epoch_us(ending.ts) - epoch_us(started_at)) FILTER (ending.state = 'idle')) AS sorted
    FROM waits JOIN sessions USING (session_id) JOIN configs USING (config_id)
    GROUP BY real_queue
)
SELECT queue, n_sessions, n_ready,
       sorted[(50 * n_ready + 99) // 100] AS p50_us, sorted[(90 * n_ready + 99) // 100] AS p90_us,
       sorted[(99 * n_ready + 99) // 100] AS p99_us, sorted[n_ready] AS max_us
FROM latencies
