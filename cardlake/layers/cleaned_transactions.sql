-- Every raw transaction in the silver columns, with its rejection reason and delivery date.
SELECT
    read_id AS transaction_id,
    read_date AS transaction_timestamp,
    read_client_id AS client_id,
    read_card_id AS card_id,
    read_amount AS amount,
    trim(nullif(use_chip, ''), ' ') AS transaction_method,
    read_merchant_id AS merchant_id,
    trim(nullif(merchant_city, ''), ' ') AS merchant_city,
    trim(nullif(merchant_state, ''), ' ') AS merchant_state,
    nullif(zip, '') AS merchant_zip,
    read_mcc AS mcc,
    trim(nullif(errors, ''), ' ') AS transaction_errors,
    read_date::DATE AS transaction_date,
    year(read_date)::INTEGER AS transaction_year,
    month(read_date)::INTEGER AS transaction_month,
    coalesce(transaction_errors != '', false) AS has_transaction_error,
    transaction_method IN ('Swipe Transaction', 'Chip Transaction') AS is_card_present,
    CASE
        WHEN read_id IS NULL THEN 'INVALID_TRANSACTION_ID'
        WHEN read_date IS NULL THEN 'INVALID_TRANSACTION_DATE'
        WHEN read_client_id IS NULL THEN 'MISSING_CLIENT_ID'
        WHEN read_card_id IS NULL THEN 'MISSING_CARD_ID'
        WHEN read_amount IS NULL THEN 'INVALID_AMOUNT'
        WHEN read_mcc IS NULL THEN 'MISSING_MCC'
        WHEN transaction_method IS NULL THEN 'MISSING_TRANSACTION_METHOD'
        WHEN NOT is_card_present AND transaction_method != 'Online Transaction'
            THEN 'INVALID_TRANSACTION_METHOD'
    END AS rejection_reason,
    delivery_date
FROM parsed_transactions
