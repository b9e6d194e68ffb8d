SELECT
    transaction_year, transaction_month, count(*) AS row_count, count(DISTINCT transaction_id) AS id_count,
    sum(amount)::DECIMAL(28, 2) AS net_amount, count(*) FILTER (is_fraud) AS fraud_count,
    added_ids + removed_ids + changed_ids > 0 AS rebuilt
FROM gold_fraud_analytics
JOIN late_delivery_backfill USING (transaction_year, transaction_month)
GROUP BY ALL
