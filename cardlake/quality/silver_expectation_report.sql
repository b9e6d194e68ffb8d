WITH checks (table_name, expectation, met) AS (
    SELECT 'silver_transactions', 'has_merchant', merchant_id IS NOT NULL FROM silver_transactions
    UNION ALL SELECT 'silver_transactions', 'amount_not_zero', amount != 0 FROM silver_transactions
    UNION ALL SELECT 'silver_transactions', 'category_has_four_digits', mcc >= 0 AND mcc < 10000
        FROM silver_transactions
    UNION ALL SELECT 'silver_transactions', 'shop_has_state',
        CASE WHEN is_card_present THEN nullif(merchant_state, '') IS NOT NULL END FROM silver_transactions
    UNION ALL SELECT 'silver_cards', 'has_holder', client_id IS NOT NULL FROM silver_cards
    UNION ALL SELECT 'silver_cards', 'has_number', card_number_hash IS NOT NULL FROM silver_cards
    UNION ALL SELECT 'silver_cards', 'limit_not_negative', credit_limit >= 0 FROM silver_cards
    UNION ALL SELECT 'silver_cards', 'opened_before_expiry', account_open_date <= expiry_date FROM silver_cards
    UNION ALL SELECT 'silver_users', 'age_possible', current_age BETWEEN 0 AND 120 FROM silver_users
    UNION ALL SELECT 'silver_users', 'credit_score_in_range', credit_score BETWEEN 300 AND 850 FROM silver_users
    UNION ALL SELECT 'silver_users', 'income_positive', yearly_income > 0 FROM silver_users
    UNION ALL SELECT 'silver_users', 'home_on_earth', abs(latitude) <= 90 AND abs(longitude) <= 180 FROM silver_users
    UNION ALL SELECT 'silver_mcc', 'has_description', mcc_description IS NOT NULL FROM silver_mcc
    UNION ALL SELECT 'silver_fraud_labels', 'flag_readable', is_fraud IS NOT NULL FROM silver_fraud_labels
)
SELECT
    table_name,
    expectation,
    count(met) AS checked_rows,
    count(*) FILTER (NOT met) AS failed_rows,
    if(expectation = 'flag_readable', 0.01, 0.05)::DOUBLE AS tolerated_share,
    failed_rows / nullif(checked_rows, 0) AS failed_share,
    coalesce(failed_share <= tolerated_share, true) AS passed
FROM checks
GROUP BY table_name, expectation
