SELECT
    card_id, merchant_id, amount, min(charged) AS first_month, max(charged) AS last_month,
    count(DISTINCT charged)::INTEGER AS month_count, count(*) AS charge_count
FROM (
    SELECT *, date_trunc('month', transaction_date)::DATE AS charged,
        transaction_year * 12 + transaction_month
            - dense_rank() OVER (PARTITION BY card_id, merchant_id, amount ORDER BY charged) AS run
    FROM silver_transactions
    WHERE amount > 0 AND merchant_id IS NOT NULL
)
GROUP BY card_id, merchant_id, amount, run
HAVING month_count >= 3
