SELECT DISTINCT ON (transaction_id) * EXCLUDE (place) FROM valid_transactions ORDER BY delivery_date DESC, place
