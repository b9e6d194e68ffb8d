SELECT
    transaction_id, transaction_timestamp, transaction_year, transaction_month, client_id, card_id, amount,
    transaction_method, mcc, is_fraud, mcc_description, card_brand, card_type
FROM gold_fraud_analytics
