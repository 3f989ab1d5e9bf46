WITH parsed AS (
    SELECT *,
           TRY_CAST(regexp_extract(saved_text, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS primary_id,
           TRY_CAST(regexp_extract(saved_text_alt, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS other_id
    FROM client_runs
)
SELECT run_id, primary_id, coalesce(primary_id, other_id) AS saved_id,
       coalesce(regexp_matches(saved_text, '[^[:space:]]') AND primary_id IS NULL
                OR regexp_matches(saved_text_alt, '[^[:space:]]') AND other_id IS NULL, false) AS damaged
FROM parsed
