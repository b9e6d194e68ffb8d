SELECT
    grouping(card_brand, card_type, transaction_year)::INTEGER AS total_level,
    card_brand,
    card_type,
    transaction_year,
    count(*) AS transaction_count,
    sum(abs(amount))::DECIMAL(29, 2) AS total_transaction_value,
    (((sum(abs(amount)) * 200 + count(*))::HUGEINT // (2 * count(*)))::DECIMAL(19, 0) * 0.01)::DECIMAL(19, 2)
        AS average_transaction_value,
    count(*) FILTER (NOT is_card_present) AS online_transaction_count,
    count(*) FILTER (is_fraud) AS fraud_transaction_count
FROM gold_fraud_analytics
GROUP BY CUBE (card_brand, card_type, transaction_year)
HAVING count(*) > 0
