SELECT session_id, state, count(ts) AS n_failed_deletes
FROM sessions LEFT JOIN (SELECT DISTINCT * FROM delete_responses) USING (session_id)
GROUP BY session_id, state
HAVING count(*) FILTER (http_status IN (200, 201, 202, 204, 404)) = 0
