SELECT
    mcc,
    (row_number() OVER (PARTITION BY mcc ORDER BY fraud_value DESC, merchant_id))::INTEGER AS fraud_rank,
    * EXCLUDE (mcc)
FROM (
    SELECT mcc, merchant_id, count(*) AS transaction_count, count(*) FILTER (is_fraud) AS fraud_count,
        (sum(abs(amount)) FILTER (is_fraud))::DECIMAL(28, 2) AS fraud_value,
        count(DISTINCT card_id) FILTER (is_fraud) AS fraud_card_count
    FROM labelled_transactions
    GROUP BY mcc, merchant_id
)
WHERE merchant_id IS NOT NULL AND fraud_count > 0
QUALIFY fraud_rank <= 10
