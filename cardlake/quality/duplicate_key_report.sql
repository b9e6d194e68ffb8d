SELECT source, key_value, count(*) AS row_count, count(DISTINCT version) AS version_count
FROM (
    SELECT 'transactions', transaction_id, to_json(t)
    FROM (SELECT * EXCLUDE (delivery_date, place) FROM valid_transactions) t
    UNION ALL
    SELECT 'cards', card_id, to_json(c)
    FROM (SELECT * EXCLUDE (place) FROM cleaned_cards WHERE delivery_date IS NULL) c
    UNION ALL SELECT 'users', client_id, to_json(u) FROM cleaned_users u
    UNION ALL SELECT 'mcc', mcc, to_json(m) FROM category_entries m
    UNION ALL SELECT 'fraud_labels', transaction_id, to_json([is_fraud]) FROM label_entries
) AS arrived (source, key_value, version)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
