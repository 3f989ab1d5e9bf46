WITH scripts AS (
    SELECT run_id, regexp_extract_all(array_to_string(live_lines, ' '), '[A-Za-z0-9_.]+') AS tokens
    FROM (SELECT run_id, list_filter(string_split(code, chr(10)),
                                     lambda line: NOT regexp_matches(line, '^[ \t]*#')) AS live_lines
          FROM statements)
),
phrases AS (
    SELECT run_id, lower(tokens[place]) AS table_name,
           ' ' || lower(array_to_string(tokens[greatest(place - 5, 1):place - 1], ' ')) AS phrase,
           regexp_matches(phrase, ' (insert (into|overwrite)( table)?|create table( if not exists)?'
                                  || '|drop table( if exists)?)$') AS is_change
    FROM (SELECT *, generate_subscripts(tokens, 1) AS place FROM scripts)
    WHERE regexp_full_match(tokens[place], '[^.]+\.[^.]+')
),
uses AS (
    SELECT run_id, table_name, bool_or(is_change) AS changes_table,
           epoch_us(min(submitted_at)) AS start_us, epoch_us(max(ts)) AS end_us
    FROM phrases JOIN statements USING (run_id) JOIN statement_polls USING (session_id, statement_id)
    WHERE is_change OR regexp_matches(phrase, ' (from|join)$')
    GROUP BY run_id, table_name
    HAVING end_us > start_us
),
shared AS (
    SELECT own.run_id, own.table_name, own.changes_table, rival.run_id AS rival_run_id,
           greatest(own.start_us, rival.start_us) AS from_us, least(own.end_us, rival.end_us) AS until_us
    FROM uses AS own JOIN uses AS rival ON own.table_name = rival.table_name AND own.run_id <> rival.run_id
    WHERE rival.changes_table AND rival.start_us < own.end_us AND own.start_us < rival.end_us
),
ordered AS (
    SELECT *, max(until_us) OVER (PARTITION BY run_id, table_name ORDER BY from_us, rival_run_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS counted_until_us
    FROM shared
)
SELECT run_id, table_name, changes_table, count(*) AS n_rivals, min(rival_run_id) AS rival_run_id,
       CAST(sum(greatest(0, until_us - greatest(from_us, counted_until_us))) AS BIGINT) AS exposed_us
FROM ordered
GROUP BY run_id, table_name, changes_table
