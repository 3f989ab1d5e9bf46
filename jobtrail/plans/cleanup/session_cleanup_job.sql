WITH readable AS (
    SELECT DISTINCT page_id, run_id, gateway, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM session_pages
    WHERE http_status = 200 AND json_valid(payload)
),
listed AS (
    SELECT page_id, run_id, gateway, fetched_at, unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS pos
    FROM (SELECT *, json_extract(body, '$.sessions[*]') AS items FROM readable)
),
targets AS (
    SELECT DISTINCT run_id, CAST(entry ->> 'id' AS BIGINT) AS session_id
    FROM listed JOIN client_runs USING (run_id)
    WHERE command = 'clean' AND (entry ->> 'id') IS NOT NULL
)
SELECT run_id, session_id,
       CASE WHEN bool_or(http_status IN (200, 201, 202, 204)) THEN 'deleted'
            WHEN bool_or(http_status = 404) THEN 'not_found'
            WHEN count(ts) > 0 THEN 'failed'
            ELSE 'not_attempted' END AS outcome,
       count(ts) AS attempts,
       CASE WHEN outcome = 'failed' THEN first(body ORDER BY ts DESC, body DESC NULLS LAST) END AS detail
FROM targets LEFT JOIN (SELECT DISTINCT * FROM delete_responses) USING (run_id, session_id)
GROUP BY run_id, session_id
