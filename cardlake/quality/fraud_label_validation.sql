SELECT
    d.file_name,
    any_value(d.status) AS status,
    count(e.file_name) AS entry_count,
    count(e.file_name) - count(transaction_id) AS bad_id_count,
    count(transaction_id) FILTER (is_fraud) AS yes_count,
    count(transaction_id) FILTER (NOT is_fraud) AS no_count,
    count(transaction_id) FILTER (is_fraud IS NULL) AS unknown_count,
    count(transaction_id) - count(DISTINCT transaction_id) AS repeated_count
FROM (
    SELECT file_name, CASE
        WHEN regexp_full_match(file_text, '\s*') THEN 'EMPTY'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'MALFORMED'
        WHEN json_type(target) IS DISTINCT FROM 'OBJECT' THEN 'NO_TARGET'
        WHEN len(json_keys(target)) = 0 THEN 'NO_ENTRIES'
        ELSE 'OK'
    END AS status
    FROM label_documents
) d
LEFT JOIN label_entries e ON d.file_name = e.file_name
GROUP BY d.file_name
