SELECT DISTINCT
    transaction_id, transaction_date, l.delivery_date AS label_date, is_fraud,
    (l.delivery_date - transaction_date)::INTEGER AS delay_days
FROM valid_transactions JOIN label_entries l USING (transaction_id)
WHERE delay_days BETWEEN 0 AND 30
