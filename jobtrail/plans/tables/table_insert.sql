SELECT load_id, count(*) AS n_rows, count(*) - count(id) AS n_null_ids, min(id) AS min_id, max(id) AS max_id,
       CAST(sum(length(coalesce(txt, ''))) AS BIGINT) AS txt_chars
FROM staged_rows
GROUP BY load_id
