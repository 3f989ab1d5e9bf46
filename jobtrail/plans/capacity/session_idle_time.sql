WITH lives AS (
    SELECT session_id, created_at, seen_at FROM sessions WHERE created_at < seen_at
),
spans AS (
    SELECT session_id, submitted_at, max(ts) AS ended_at
    FROM statements JOIN statement_polls USING (session_id, statement_id)
    GROUP BY session_id, statement_id, submitted_at
    HAVING ended_at > submitted_at
),
borders AS (
    SELECT session_id, unnest([created_at, seen_at]) AS border FROM lives
    UNION
    SELECT session_id, unnest([submitted_at, ended_at]) FROM spans
),
stretches AS (
    SELECT session_id,
           epoch_us(lead(border) OVER (PARTITION BY session_id ORDER BY border)) - epoch_us(border) AS length_us,
           EXISTS (SELECT * FROM spans s
                   WHERE s.session_id = b.session_id AND submitted_at <= border AND border < ended_at) AS busy
    FROM borders b JOIN lives USING (session_id)
    WHERE border BETWEEN created_at AND seen_at
)
SELECT session_id, (SELECT count(*) FROM statements s WHERE s.session_id = t.session_id) AS n_statements,
       CAST(coalesce(sum(length_us) FILTER (busy), 0) AS BIGINT) AS busy_us,
       CAST(coalesce(sum(length_us) FILTER (NOT busy), 0) AS BIGINT) AS idle_us,
       coalesce(max(length_us) FILTER (NOT busy), 0) AS longest_idle_us
FROM stretches t
GROUP BY session_id
