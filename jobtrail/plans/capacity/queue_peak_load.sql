WITH configs AS (
    SELECT *, list_filter(extra_conf, lambda entry: entry.conf_key = 'spark.yarn.queue')[-1] AS override,
           coalesce(CASE WHEN override IS NULL THEN queue ELSE override['conf_value'] END, 'default') AS real_queue
    FROM job_configs
),
held AS (
    SELECT real_queue AS queue, created_at, seen_at,
           CAST(greatest(coalesce(executor_instances, 2), 0) AS BIGINT)
               * greatest(coalesce(executor_cores, 2), 0) AS cores,
           unnest(range(date_trunc('day', created_at), seen_at, INTERVAL 1 DAY)) AS midnight
    FROM sessions JOIN configs USING (config_id)
    WHERE created_at < seen_at
),
loads AS (
    SELECT queue, midnight, instant, count(*) AS n_sessions,
           count(*) FILTER (created_at <= instant AND instant < seen_at) AS n_open,
           sum(cores) FILTER (created_at <= instant AND instant < seen_at) AS cores
    FROM (SELECT DISTINCT queue, midnight, greatest(created_at, midnight) AS instant FROM held)
    JOIN held USING (queue, midnight)
    GROUP BY queue, midnight, instant
)
SELECT queue, CAST(midnight AS DATE) AS utc_day, n_sessions, max(n_open) AS peak_sessions,
       CAST(max(cores) AS BIGINT) AS peak_cores, first(instant ORDER BY n_open DESC, instant) AS peak_at
FROM loads
GROUP BY queue, midnight, n_sessions
