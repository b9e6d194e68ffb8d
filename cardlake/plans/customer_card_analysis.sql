SELECT * EXCLUDE (total_level, transaction_year) FROM card_report_cube WHERE total_level = 1
