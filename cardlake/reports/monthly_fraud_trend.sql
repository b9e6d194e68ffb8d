WITH monthly AS (
    SELECT
        date_trunc('month', transaction_date)::DATE AS month_start,
        transaction_method,
        count(transaction_id) AS transaction_count,
        coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS total_value,
        count(is_fraud) AS labelled_count,
        count(*) FILTER (is_fraud) AS fraud_count,
        avg(is_fraud::INTEGER) AS fraud_rate
    FROM labelled_transactions
    GROUP BY ALL
)
SELECT
    m.*,
    m.fraud_rate - (
        SELECT p.fraud_rate FROM monthly p
        WHERE p.transaction_method = m.transaction_method AND p.month_start = m.month_start - INTERVAL 1 MONTH
    ) AS rate_change,
    (
        SELECT sum(p.fraud_count) / nullif(sum(p.labelled_count), 0) FROM monthly p
        WHERE p.transaction_method = m.transaction_method
            AND p.month_start BETWEEN m.month_start - INTERVAL 2 MONTH AND m.month_start
    ) AS trailing_fraud_rate
FROM monthly m
