WITH pages AS (
    SELECT 'session_pages' AS source_table, page_id, gateway, fetched_at, command, http_status, payload
    FROM session_pages LEFT JOIN client_runs USING (run_id)
    UNION
    SELECT 'crowded_pages', page_id, gateway, fetched_at, command, http_status, payload FROM crowded_pages
),
readable AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM pages WHERE http_status = 200
),
counted AS (
    SELECT source_table, page_id, gateway, fetched_at, command IS NOT DISTINCT FROM 'clean' AS is_cleanup,
           CASE WHEN json_type(body, '$.total') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> 'total' AS BIGINT) END AS n_total,
           len(json_extract(body, '$.sessions[*]')) AS n_entries,
           len(list_distinct(json_extract_string(body, '$.sessions[*].id'))) AS n_ids
    FROM readable
)
SELECT *, n_total - n_ids AS n_unreached,
       CASE WHEN n_entries >= n_total THEN 'unusable_entries'
            WHEN n_entries >= 1000 THEN 'client_limit' ELSE 'short_page' END AS reason
FROM counted
WHERE n_total > n_ids
