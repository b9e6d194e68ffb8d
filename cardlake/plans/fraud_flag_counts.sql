SELECT is_fraud, count(*) AS transaction_count FROM labelled_transactions GROUP BY ALL
