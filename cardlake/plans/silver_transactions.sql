SELECT * EXCLUDE (delivery_date, place) FROM valid_transactions WHERE place = 1
