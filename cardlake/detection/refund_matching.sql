SELECT DISTINCT ON (r.transaction_id)
    r.transaction_id AS refund_id,
    r.card_id,
    r.merchant_id,
    -r.amount AS refund_value,
    p.transaction_id AS purchase_id,
    (r.transaction_date - p.transaction_date)::INTEGER AS days_to_refund
FROM silver_transactions r
LEFT JOIN silver_transactions p
    ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND p.amount = -r.amount
    AND p.transaction_timestamp BETWEEN r.transaction_timestamp - INTERVAL 90 DAY AND r.transaction_timestamp
WHERE r.amount < 0
ORDER BY p.transaction_timestamp DESC, p.transaction_id DESC
