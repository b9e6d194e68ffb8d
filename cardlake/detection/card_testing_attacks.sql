SELECT DISTINCT ON (t.transaction_id)
    t.transaction_id,
    t.card_id,
    t.amount,
    p.transaction_id AS probe_id,
    p.amount AS probe_amount,
    epoch_us(t.transaction_timestamp - p.transaction_timestamp) // 1000000 AS gap_seconds
FROM silver_transactions t
JOIN silver_transactions p
    ON p.card_id = t.card_id
    AND p.transaction_timestamp BETWEEN t.transaction_timestamp - INTERVAL 1 HOUR AND t.transaction_timestamp
WHERE t.amount >= 100 AND p.amount > 0 AND p.amount <= 3
ORDER BY p.transaction_timestamp DESC, p.transaction_id DESC
