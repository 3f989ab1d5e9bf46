WITH calls AS (
    SELECT 'session_pages' AS call_kind, fetched_at AS ts, http_status FROM (SELECT DISTINCT * FROM session_pages)
    UNION ALL SELECT 'log_pages', fetched_at, http_status FROM (SELECT DISTINCT * FROM log_pages)
    UNION ALL SELECT 'session_polls', ts, http_status FROM (SELECT DISTINCT * FROM session_polls)
    UNION ALL SELECT 'statement_polls', ts, http_status FROM (SELECT DISTINCT * FROM statement_polls)
    UNION ALL SELECT 'delete_responses', ts, http_status FROM (SELECT DISTINCT * FROM delete_responses)
),
hourly AS (
    SELECT call_kind, date_trunc('hour', ts) AS hour_start, count(*) AS n_calls,
           count(*) FILTER (http_status IS NULL OR http_status >= 400 AND http_status <> 404) AS n_errors,
           count(*) FILTER (http_status = 404) AS n_not_found
    FROM calls
    GROUP BY ALL
)
SELECT *, n_errors / n_calls AS error_rate, sum(n_errors) OVER earlier / sum(n_calls) OVER earlier AS baseline_rate
FROM hourly
WINDOW earlier AS (PARTITION BY call_kind ORDER BY hour_start
                   RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
