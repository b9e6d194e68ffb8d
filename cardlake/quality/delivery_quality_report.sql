SELECT
    delivery_date,
    count(*) AS row_count,
    count(rejection_reason) AS rejected_rows,
    count(rejection_reason) / count(*) AS rejected_share,
    count(*) FILTER (ok AND delivery_date - transaction_date > 3) AS late_rows,
    (max(delivery_date - transaction_date) FILTER (ok))::INTEGER AS max_delay_days,
    count(*) FILTER (ok AND first_valid < delivery_date) AS resent_rows,
    count(DISTINCT (transaction_year, transaction_month)) FILTER (ok) AS months_touched
FROM (
    SELECT *, rejection_reason IS NULL AS ok,
        min(delivery_date) FILTER (rejection_reason IS NULL) OVER (PARTITION BY transaction_id) AS first_valid
    FROM cleaned_transactions
)
GROUP BY delivery_date
