-- Every silver label with the day of its first entry.
SELECT transaction_id, s.is_fraud, min(e.delivery_date) AS label_date
FROM silver_fraud_labels s
JOIN label_entries e USING (transaction_id)
GROUP BY ALL
