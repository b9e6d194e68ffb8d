SELECT transaction_id, CASE WHEN count(is_fraud) = count(*) THEN bool_and(is_fraud) END AS is_fraud
FROM label_entries
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
