SELECT * FROM silver_transactions LEFT JOIN silver_fraud_labels USING (transaction_id)
