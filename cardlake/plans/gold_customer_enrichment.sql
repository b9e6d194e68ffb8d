SELECT
    transaction_id, transaction_year, transaction_month, g.client_id, card_id, amount, is_fraud,
    mcc_description, card_brand, card_type, u.client_id IS NOT NULL AS client_known,
    gender, age_group, credit_score_band, yearly_income, debt_to_income_ratio
FROM gold_fraud_analytics g
LEFT JOIN silver_users u ON g.client_id = u.client_id
