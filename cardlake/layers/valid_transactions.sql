-- The transactions that break no rule. Among those with one id, the least has place 1.
SELECT * EXCLUDE (rejection_reason), row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_timestamp, client_id, card_id, amount, transaction_method, merchant_id NULLS FIRST,
        merchant_city NULLS FIRST, merchant_state NULLS FIRST, merchant_zip NULLS FIRST, mcc,
        transaction_errors NULLS FIRST, delivery_date
) AS place
FROM cleaned_transactions
WHERE rejection_reason IS NULL
