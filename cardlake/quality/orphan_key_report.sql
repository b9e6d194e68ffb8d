SELECT relation, missing_key, count(*) AS row_count
FROM (
    SELECT 'transaction_card', card_id FROM silver_transactions ANTI JOIN silver_cards USING (card_id)
    UNION ALL
    SELECT 'transaction_client', client_id FROM silver_transactions ANTI JOIN silver_users USING (client_id)
    UNION ALL
    SELECT 'transaction_mcc', mcc FROM silver_transactions ANTI JOIN silver_mcc USING (mcc)
    UNION ALL
    SELECT 'card_client', client_id FROM silver_cards ANTI JOIN silver_users USING (client_id)
    UNION ALL
    SELECT 'label_transaction', transaction_id
    FROM silver_fraud_labels ANTI JOIN silver_transactions USING (transaction_id)
) AS dangling (relation, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
