WITH attempts AS (
    SELECT state, http_status,
           epoch_us(ts) - (SELECT epoch_us(max(submitted_at)) FROM statements s
                           WHERE s.session_id = p.session_id AND submitted_at <= ts) AS age_us
    FROM (SELECT DISTINCT * FROM session_polls WHERE phase = 'attach') p
)
SELECT coalesce(age_us // 3600000000, -1) AS age_hours, count(*) AS n_attempts,
       count(*) FILTER (state = 'idle') AS n_reused,
       count(*) FILTER (state IS DISTINCT FROM 'idle' AND (
           http_status = 404 OR lower(state) IN ('dead', 'error', 'killed', 'shutting_down'))) AS n_gone,
       n_reused / n_attempts AS hit_rate
FROM attempts
GROUP BY age_hours
