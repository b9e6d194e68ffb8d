WITH held AS (
    SELECT client_id, count(*) AS cards, sum(credit_limit) AS limits
    FROM silver_cards WHERE card_id IS NOT NULL GROUP BY ALL
), favourite AS (
    SELECT client_id, first(mcc ORDER BY spent DESC, mcc) AS code
    FROM (SELECT client_id, mcc, sum(amount) AS spent FROM silver_transactions WHERE amount > 0 GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    client_id,
    coalesce(any_value(cards), 0) AS card_count,
    coalesce(any_value(limits), 0)::DECIMAL(28, 2) AS total_credit_limit,
    count(transaction_id) AS transaction_count,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS purchase_value,
    coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS refund_value,
    count(DISTINCT merchant_id) AS merchant_count,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date,
    any_value(code) AS top_mcc,
    count(*) FILTER (is_fraud) AS fraud_count
FROM silver_users
LEFT JOIN held USING (client_id)
LEFT JOIN favourite USING (client_id)
LEFT JOIN labelled_transactions USING (client_id)
WHERE client_id IS NOT NULL
GROUP BY client_id
