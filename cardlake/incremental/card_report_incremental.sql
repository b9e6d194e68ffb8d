SELECT
    quarter_start,
    card_brand,
    card_type,
    count(*) AS transaction_count,
    sum(abs(amount))::DECIMAL(29, 2) AS total_transaction_value,
    (((sum(abs(amount)) * 200 + count(*))::HUGEINT // (2 * count(*)))::DECIMAL(19, 0) * 0.01)::DECIMAL(19, 2)
        AS average_transaction_value,
    count(*) FILTER (NOT is_card_present) AS online_transaction_count,
    count(*) FILTER (is_fraud) AS fraud_transaction_count
FROM (
    SELECT DISTINCT ON (quarter_start, transaction_id) *
    FROM (SELECT DISTINCT date_trunc('quarter', delivery_date)::DATE AS quarter_start FROM bronze_transactions)
    JOIN valid_transactions ON delivery_date < quarter_start + INTERVAL 3 MONTH
    ORDER BY place
)
LEFT JOIN silver_fraud_labels USING (transaction_id)
LEFT JOIN silver_cards USING (card_id)
GROUP BY ALL
