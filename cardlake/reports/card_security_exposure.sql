SELECT
    has_chip,
    card_on_dark_web,
    count(DISTINCT card_id) AS card_count,
    coalesce(any_value(group_limit), 0)::DECIMAL(28, 2) AS total_credit_limit,
    count(DISTINCT card_id) FILTER (is_fraud) AS fraud_card_count,
    count(transaction_id) AS transaction_count,
    coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS total_value,
    count(is_fraud) AS labelled_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    avg(is_fraud::INTEGER) AS fraud_rate
FROM (
    SELECT *, sum(credit_limit) OVER (PARTITION BY has_chip, card_on_dark_web) AS group_limit
    FROM silver_cards
    WHERE card_id IS NOT NULL
)
LEFT JOIN labelled_transactions USING (card_id)
GROUP BY ALL
