SELECT
    account_open_date AS cohort_month,
    date_diff('month', account_open_date, transaction_date)::INTEGER AS months_open,
    cohort_cards,
    count(DISTINCT card_id) AS active_cards,
    count(DISTINCT card_id) / cohort_cards AS active_share,
    sum(abs(amount))::DECIMAL(28, 2) AS total_value
FROM (
    SELECT card_id, account_open_date, count(card_id) OVER (PARTITION BY account_open_date) AS cohort_cards
    FROM silver_cards
)
JOIN silver_transactions USING (card_id)
WHERE transaction_date >= account_open_date
GROUP BY 1, 2, 3
