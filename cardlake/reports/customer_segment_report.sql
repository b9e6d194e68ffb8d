SELECT
    age_group,
    credit_score_band,
    count(DISTINCT client_id) AS client_count,
    count(DISTINCT client_id) FILTER (transaction_id IS NOT NULL) AS active_client_count,
    any_value(segment_debt) AS average_debt_to_income,
    count(transaction_id) AS transaction_count,
    coalesce(sum(abs(amount)), 0)::DECIMAL(28, 2) AS total_value,
    count(is_fraud) AS labelled_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    avg(is_fraud::INTEGER) AS fraud_rate
FROM (
    SELECT *, avg(debt_to_income_ratio) OVER (PARTITION BY age_group, credit_score_band) AS segment_debt
    FROM silver_users
    WHERE client_id IS NOT NULL
)
LEFT JOIN labelled_transactions USING (client_id)
GROUP BY ALL
