SELECT
    transaction_id,
    lag(transaction_id) OVER alike AS previous_transaction_id,
    card_id,
    merchant_id,
    amount,
    epoch_us(transaction_timestamp - lag(transaction_timestamp) OVER alike) // 1000000 AS gap_seconds
FROM silver_transactions
WHERE amount > 0 AND merchant_id IS NOT NULL AND NOT has_transaction_error
WINDOW alike AS (PARTITION BY card_id, merchant_id, amount ORDER BY transaction_timestamp, transaction_id)
QUALIFY transaction_timestamp <= lag(transaction_timestamp) OVER alike + INTERVAL 10 MINUTE
