SELECT
    state,
    city,
    count(transaction_id) AS transaction_count,
    coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS total_value,
    count(is_fraud) AS labelled_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    avg(is_fraud::INTEGER) AS fraud_rate,
    count(DISTINCT merchant_id) AS merchant_count,
    total_value::DOUBLE / nullif(sum(total_value) OVER (PARTITION BY state), 0) AS state_value_share
FROM (
    SELECT *, translate(
        coalesce(nullif(COLUMNS('^merchant_(state|city)$'), ''), 'UNKNOWN'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS "\1"
    FROM labelled_transactions
    WHERE is_card_present
)
GROUP BY state, city
