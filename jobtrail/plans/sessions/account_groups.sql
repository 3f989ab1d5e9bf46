WITH RECURSIVE mentions AS (
    SELECT DISTINCT *
    FROM (SELECT session_id, unnest([owner_name, proxy_user, proxy_user_name]) AS account FROM sessions)
    WHERE account <> ''
),
links AS (
    SELECT DISTINCT a.account, b.account AS other FROM mentions a JOIN mentions b USING (session_id)
),
reach AS (
    SELECT account, other FROM links
    UNION
    SELECT reach.account, links.other FROM reach JOIN links ON links.account = reach.other
)
SELECT account, min(other) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM mentions WHERE mentions.account = reach.account) AS n_sessions
FROM reach
GROUP BY account
