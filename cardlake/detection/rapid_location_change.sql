SELECT
    transaction_id,
    card_id,
    lag(transaction_id) OVER by_card AS previous_transaction_id,
    lag(state) OVER by_card AS previous_state,
    state,
    epoch_us(transaction_timestamp - lag(transaction_timestamp) OVER by_card) // 1000000 AS gap_seconds
FROM (
    SELECT *, translate(merchant_state, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS state
    FROM silver_transactions
    WHERE is_card_present AND merchant_state != ''
)
WINDOW by_card AS (PARTITION BY card_id ORDER BY transaction_timestamp, transaction_id)
QUALIFY state != previous_state
    AND transaction_timestamp <= lag(transaction_timestamp) OVER by_card + INTERVAL 60 MINUTE
