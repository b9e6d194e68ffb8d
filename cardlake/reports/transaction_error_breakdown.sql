SELECT
    error_name,
    transaction_method,
    count(transaction_id) AS transaction_count,
    coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS total_value,
    count(is_fraud) AS labelled_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    avg(is_fraud::INTEGER) AS fraud_rate,
    count(*) / any_value(method_count) AS method_share
FROM (
    SELECT DISTINCT *, trim(unnest(string_split(transaction_errors, ',')), ' ') AS error_name
    FROM (SELECT *, count(*) OVER (PARTITION BY transaction_method) AS method_count FROM labelled_transactions)
)
WHERE error_name != ''
GROUP BY ALL
