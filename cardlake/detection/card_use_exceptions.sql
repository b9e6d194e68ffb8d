SELECT * FROM (
    SELECT
        transaction_id,
        unnest([
            CASE WHEN transaction_date < account_open_date THEN 'BEFORE_OPENING' END,
            CASE WHEN transaction_date >= expiry_date + INTERVAL 1 MONTH THEN 'AFTER_EXPIRY' END,
            CASE WHEN t.client_id != c.client_id THEN 'OTHER_CLIENT' END
        ]) AS exception_type,
        card_id, t.client_id, c.client_id AS holder_id, transaction_date, amount
    FROM silver_transactions t JOIN silver_cards c USING (card_id)
)
WHERE exception_type IS NOT NULL
