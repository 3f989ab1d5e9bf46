WITH readable AS (
    SELECT run_id, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM session_pages
    WHERE http_status = 200 AND json_valid(payload)
),
targets AS (
    SELECT DISTINCT run_id, CAST(entry ->> 'id' AS BIGINT) AS session_id
    FROM (SELECT run_id, unnest(json_extract(body, '$.sessions[*]')) AS entry FROM readable)
    WHERE (entry ->> 'id') IS NOT NULL
),
ledger AS (
    SELECT run_id,
           CASE WHEN bool_or(http_status IN (200, 201, 202, 204)) THEN 'deleted'
                WHEN bool_or(http_status = 404) THEN 'not_found'
                WHEN count(ts) > 0 THEN 'failed'
                ELSE 'not_attempted' END AS outcome
    FROM targets LEFT JOIN delete_responses USING (run_id, session_id)
    GROUP BY run_id, session_id
)
SELECT run_id, workspace, started_at,
       CASE WHEN run_id NOT IN (SELECT run_id FROM readable) THEN 'blind'
            WHEN count(outcome) = 0 THEN 'nothing_listed'
            WHEN bool_and(outcome IN ('deleted', 'not_found')) THEN 'complete'
            ELSE 'incomplete' END AS status,
       count(outcome) AS n_listed,
       count(*) FILTER (outcome = 'deleted') AS n_deleted,
       count(*) FILTER (outcome = 'not_found') AS n_not_found,
       count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (outcome = 'not_attempted') AS n_not_attempted
FROM client_runs LEFT JOIN ledger USING (run_id)
WHERE command = 'clean'
GROUP BY run_id, workspace, started_at
