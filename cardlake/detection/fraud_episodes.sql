WITH frauds AS (
    SELECT * FROM silver_transactions JOIN dated_labels USING (transaction_id) WHERE is_fraud
), starts AS (
    SELECT DISTINCT card_id, transaction_date AS day
    FROM frauds f
    WHERE NOT EXISTS (
        FROM frauds e WHERE e.card_id = f.card_id AND f.transaction_date - e.transaction_date BETWEEN 1 AND 7
    )
), numbered AS (
    SELECT *, (SELECT count(*) FROM starts s WHERE s.card_id = f.card_id AND s.day <= f.transaction_date) AS number
    FROM frauds f
)
SELECT
    card_id,
    number::INTEGER AS episode,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date,
    count(*) AS fraud_count,
    sum(abs(amount))::DECIMAL(28, 2) AS fraud_value,
    (min(label_date) - min(transaction_date))::INTEGER AS days_to_detect
FROM numbered
GROUP BY ALL
