SELECT
    card_id,
    min(transaction_timestamp) AS burst_start,
    max(transaction_timestamp) AS burst_end,
    count(*) AS transaction_count,
    sum(abs(amount))::DECIMAL(28, 2) AS total_value,
    count(*) FILTER (has_transaction_error) AS error_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_id ORDER BY transaction_timestamp) AS burst
    FROM (
        SELECT *, transaction_timestamp - INTERVAL 30 MINUTE
            > lag(transaction_timestamp) OVER (PARTITION BY card_id ORDER BY transaction_timestamp) AS opens
        FROM silver_transactions
    )
)
GROUP BY card_id, burst
