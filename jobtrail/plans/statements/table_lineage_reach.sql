WITH RECURSIVE scripts AS (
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
),
links AS (
    SELECT DISTINCT r.table_name AS source_table, w.table_name AS target_table
    FROM uses r JOIN uses w USING (run_id)
    WHERE r.action = 'read' AND w.action = 'write'
),
reach (source_table, target_table, hops) USING KEY (source_table, target_table) AS (
    SELECT source_table, target_table, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.source_table, l.target_table, r.hops + 1
    FROM reach r JOIN links l ON l.source_table = r.target_table
    ANTI JOIN recurring.reach known ON known.source_table = r.source_table AND known.target_table = l.target_table
)
SELECT * FROM reach WHERE source_table <> target_table
