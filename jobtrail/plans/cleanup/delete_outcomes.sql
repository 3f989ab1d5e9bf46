SELECT run_id, session_id, ts,
       CASE WHEN http_status IN (200, 201, 202, 204) THEN 'deleted'
            WHEN http_status = 404 THEN 'not_found'
            ELSE 'failed' END AS outcome,
       CASE WHEN outcome = 'failed' THEN body END AS detail
FROM (SELECT DISTINCT * FROM delete_responses)
WHERE session_id IS NOT NULL
