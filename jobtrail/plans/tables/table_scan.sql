SELECT load_id, id, txt
FROM staged_rows
