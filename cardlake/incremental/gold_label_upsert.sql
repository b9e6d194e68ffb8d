SELECT transaction_id, transaction_year, transaction_month, old_is_fraud, is_fraud AS new_is_fraud
FROM labelled_transactions
LEFT JOIN (
    SELECT transaction_id, first(is_fraud ORDER BY is_fraud NULLS FIRST) AS old_is_fraud
    FROM label_entries
    WHERE delivery_date < DATE '2023-07-01'
    GROUP BY transaction_id
) USING (transaction_id)
WHERE old_is_fraud IS DISTINCT FROM is_fraud
