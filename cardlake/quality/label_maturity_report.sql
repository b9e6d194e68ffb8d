SELECT
    date_trunc('month', transaction_date)::DATE AS month_start,
    count(*) AS transaction_count,
    count(delay) AS labelled_count,
    count(*) FILTER (delay <= 30) / count(*) AS labelled_share_30d,
    count(*) FILTER (delay <= 60) / count(*) AS labelled_share_60d,
    count(*) FILTER (delay <= 90) / count(*) AS labelled_share_90d,
    avg(delay) AS average_delay_days,
    max(delay)::INTEGER AS max_delay_days
FROM (
    SELECT transaction_date, CASE WHEN is_fraud IS NOT NULL THEN label_date - transaction_date END AS delay
    FROM silver_transactions
    LEFT JOIN dated_labels USING (transaction_id)
)
GROUP BY ALL
