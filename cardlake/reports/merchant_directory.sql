SELECT
    merchant_id,
    first(mcc ORDER BY uses DESC, mcc) AS main_mcc,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date,
    count(*) AS transaction_count,
    sum(abs(amount))::DECIMAL(28, 2) AS total_value,
    count(is_fraud) AS labelled_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    avg(is_fraud::INTEGER) AS fraud_rate,
    avg((transaction_method = 'Online Transaction')::INTEGER) AS online_share,
    avg((amount < 0)::INTEGER) AS refund_share,
    count(DISTINCT card_id) AS card_count
FROM (SELECT *, count(*) OVER (PARTITION BY merchant_id, mcc) AS uses FROM labelled_transactions)
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
