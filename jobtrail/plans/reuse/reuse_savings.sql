WITH leads AS (
    SELECT CAST(started_at AS DATE) AS utc_day, (epoch_us(submitted_at) - epoch_us(started_at)) / 1e6 AS lead_s,
           run_id IN (SELECT run_id FROM session_polls WHERE phase = 'wait') AS cold
    FROM client_runs JOIN statements USING (run_id)
)
SELECT utc_day, count(*) FILTER (NOT cold) AS n_warm, count(*) FILTER (cold) AS n_cold,
       avg(lead_s) FILTER (NOT cold) AS mean_warm_s, avg(lead_s) FILTER (cold) AS mean_cold_s,
       n_warm * (mean_cold_s - mean_warm_s) AS saved_s
FROM leads
WHERE lead_s >= 0
GROUP BY utc_day
