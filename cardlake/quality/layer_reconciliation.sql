SELECT
    transaction_year,
    transaction_month,
    count(*) FILTER (layer = 'bronze') AS bronze_rows,
    coalesce(sum(amount) FILTER (layer = 'bronze'), 0)::DECIMAL(28, 2) AS bronze_amount,
    count(*) FILTER (layer = 'quarantined') AS quarantined_rows,
    coalesce(sum(amount) FILTER (layer = 'quarantined'), 0)::DECIMAL(28, 2) AS quarantined_amount,
    count(*) FILTER (layer = 'duplicate') AS duplicate_rows,
    coalesce(sum(amount) FILTER (layer = 'duplicate'), 0)::DECIMAL(28, 2) AS duplicate_amount,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    coalesce(sum(amount) FILTER (layer = 'silver'), 0)::DECIMAL(28, 2) AS silver_amount,
    count(*) FILTER (layer = 'gold') AS gold_rows,
    coalesce(sum(amount) FILTER (layer = 'gold'), 0)::DECIMAL(28, 2) AS gold_amount
FROM (
    SELECT 'bronze' AS layer, * FROM cleaned_transactions
    UNION ALL BY NAME SELECT 'quarantined' AS layer, * FROM quarantine_transactions
    UNION ALL BY NAME SELECT 'duplicate' AS layer, * FROM valid_transactions WHERE place > 1
    UNION ALL BY NAME SELECT 'silver' AS layer, * FROM silver_transactions
    UNION ALL BY NAME SELECT 'gold' AS layer, * FROM gold_fraud_analytics
)
GROUP BY ALL
