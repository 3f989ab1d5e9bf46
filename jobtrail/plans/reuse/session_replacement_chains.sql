WITH RECURSIVE looks AS (
    SELECT DISTINCT run_id, session_id, phase FROM session_polls
),
parents AS (
    SELECT b.session_id, max(a.session_id) FILTER (
               a.phase = 'attach' AND b.phase = 'wait' AND a.session_id < b.session_id) AS parent_id
    FROM looks a JOIN looks b USING (run_id)
    GROUP BY b.session_id
),
chains AS (
    SELECT session_id, parent_id, session_id AS root_id, CAST(0 AS BIGINT) AS depth
    FROM parents
    WHERE parent_id IS NULL
    UNION ALL
    SELECT p.session_id, p.parent_id, root_id, depth + 1 FROM parents p JOIN chains c ON p.parent_id = c.session_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size
FROM chains
