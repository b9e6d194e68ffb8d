SELECT
    card_id,
    transaction_date,
    count(*) AS transaction_count,
    sum(abs(amount))::DECIMAL(28, 2) AS total_value,
    max(pause)::INTEGER AS idle_days
FROM (
    SELECT *, transaction_date - lag(transaction_date) OVER (PARTITION BY card_id ORDER BY transaction_date) AS pause
    FROM silver_transactions
)
GROUP BY ALL
HAVING idle_days >= 90
