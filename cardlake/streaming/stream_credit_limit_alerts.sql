SELECT DISTINCT ON (card_id, month_start) *
FROM (
    SELECT
        card_id,
        date_trunc('month', transaction_date)::DATE AS month_start,
        transaction_id,
        transaction_timestamp,
        (sum(amount) OVER (
            PARTITION BY card_id, month_start ORDER BY transaction_timestamp, transaction_id
        ))::DECIMAL(28, 2) AS running_amount,
        credit_limit
    FROM silver_transactions JOIN silver_cards USING (card_id)
    WHERE credit_limit > 0
)
WHERE running_amount > credit_limit
ORDER BY transaction_timestamp, transaction_id
