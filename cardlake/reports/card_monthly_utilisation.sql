SELECT
    card_id,
    date_trunc('month', transaction_date)::DATE AS month_start,
    count(*) AS transaction_count,
    sum(greatest(amount, 0))::DECIMAL(28, 2) AS purchase_value,
    sum(greatest(-amount, 0))::DECIMAL(28, 2) AS refund_value,
    (purchase_value - refund_value)::DECIMAL(28, 2) AS net_amount,
    (sum(net_amount) OVER (PARTITION BY card_id ORDER BY month_start))::DECIMAL(28, 2) AS running_net_amount,
    credit_limit,
    CASE WHEN credit_limit > 0 THEN net_amount::DOUBLE / credit_limit END AS utilisation,
    CASE WHEN credit_limit > 0 THEN net_amount > credit_limit END AS over_limit
FROM silver_transactions LEFT JOIN silver_cards USING (card_id)
GROUP BY card_id, month_start, credit_limit
