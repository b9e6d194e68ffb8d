SELECT source, rows_read, rows_rejected, rows_read - rows_rejected - kept AS duplicates_dropped,
    kept AS rows_written
FROM (
    SELECT 'transactions', count(*), count(rejection_reason), (SELECT count(*) FROM silver_transactions)
    FROM cleaned_transactions
    UNION ALL SELECT 'cards', count(*), 0, (SELECT count(*) FROM silver_cards) FROM bronze_cards
    UNION ALL SELECT 'users', count(*), 0, (SELECT count(*) FROM silver_users) FROM bronze_users
    UNION ALL SELECT 'mcc', count(*), 0, (SELECT count(*) FROM silver_mcc) FROM category_entries
    UNION ALL
    SELECT 'fraud_labels', count(*), count(*) - count(transaction_id), count(DISTINCT transaction_id)
    FROM label_entries
) AS counted (source, rows_read, rows_rejected, kept)
