WITH scripts AS (
    SELECT run_id, regexp_extract_all(array_to_string(live_lines, ' '), '[A-Za-z0-9_.]+') AS tokens
    FROM (SELECT run_id, list_filter(string_split(code, chr(10)),
                                     lambda line: NOT regexp_matches(line, '^[ \t]*#')) AS live_lines
          FROM statements)
),
phrases AS (
    SELECT run_id, lower(tokens[place]) AS table_name,
           ' ' || lower(array_to_string(tokens[greatest(place - 5, 1):place - 1], ' ')) AS phrase
    FROM (SELECT *, generate_subscripts(tokens, 1) AS place FROM scripts)
    WHERE regexp_full_match(tokens[place], '[^.]+\.[^.]+')
),
uses AS (
    SELECT run_id, table_name,
           CASE WHEN regexp_matches(phrase, ' (from|join)$') THEN 'read'
                WHEN regexp_matches(phrase, ' insert (into|overwrite)( table)?$') THEN 'write'
                WHEN regexp_matches(phrase, ' create table( if not exists)?$') THEN 'create'
                WHEN regexp_matches(phrase, ' drop table( if exists)?$') THEN 'drop' END AS action
    FROM phrases
)
SELECT table_name, action, count(DISTINCT run_id) AS n_statements, count(DISTINCT session_id) AS n_sessions,
       max(submitted_at) AS last_used_at
FROM uses JOIN statements USING (run_id)
WHERE action IS NOT NULL
GROUP BY table_name, action
