SELECT transaction_id, t.card_id, transaction_date, amount, h.* EXCLUDE (card_id, valid_from, valid_to)
FROM silver_transactions t
LEFT JOIN card_version_history h
    ON h.card_id = t.card_id
    AND coalesce(valid_from <= transaction_date, true) AND coalesce(valid_to > transaction_date, true)
