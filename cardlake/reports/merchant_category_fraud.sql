SELECT
    mcc,
    mcc_description,
    count(transaction_id) AS transaction_count,
    coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS total_value,
    count(is_fraud) AS labelled_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    avg(is_fraud::INTEGER) AS fraud_rate,
    coalesce(sum(abs(amount)) FILTER (is_fraud), 0)::DECIMAL(28, 2) AS fraud_value,
    fraud_value::DOUBLE / nullif(sum(fraud_value) OVER (), 0) AS fraud_value_share,
    count(DISTINCT merchant_id) AS merchant_count
FROM gold_fraud_analytics
GROUP BY mcc, mcc_description
