WITH hits (rule_name, transaction_id) AS (
    SELECT 'card_use_exception', transaction_id FROM card_use_exceptions
    UNION SELECT 'rapid_location_change', transaction_id FROM rapid_location_change
    UNION SELECT 'repeated_charge', transaction_id FROM repeated_charges
    UNION SELECT 'amount_outlier', transaction_id FROM client_amount_outliers
    UNION SELECT 'card_testing', transaction_id FROM card_testing_attacks
    UNION SELECT 'velocity_alert', transaction_id FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, transaction_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS start
        FROM silver_transactions
    ) QUALIFY count(*) OVER (PARTITION BY card_id, start) >= 5
    UNION SELECT 'dormant_card', transaction_id
        FROM silver_transactions JOIN dormant_card_reactivation USING (card_id, transaction_date)
    UNION SELECT 'unmatched_refund', refund_id FROM refund_matching WHERE purchase_id IS NULL
), rules AS (
    SELECT unnest([
        'card_use_exception', 'rapid_location_change', 'repeated_charge', 'amount_outlier', 'card_testing',
        'velocity_alert', 'dormant_card', 'unmatched_refund', 'any_rule'
    ]) AS rule_name
), counts AS (
    SELECT rule_name, count(transaction_id) AS flagged_count, count(is_fraud) AS labelled_count,
        count(*) FILTER (is_fraud) AS fraud_count, avg(is_fraud::INTEGER) AS rule_precision
    FROM rules
    LEFT JOIN (FROM hits UNION SELECT 'any_rule', transaction_id FROM hits) USING (rule_name)
    LEFT JOIN labelled_transactions USING (transaction_id)
    GROUP BY ALL
)
SELECT
    *,
    fraud_count / (SELECT nullif(count(*), 0) FROM labelled_transactions WHERE is_fraud) AS rule_recall,
    rule_precision / (SELECT nullif(avg(is_fraud::INTEGER), 0) FROM labelled_transactions) AS lift
FROM counts
