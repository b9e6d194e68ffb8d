SELECT * EXCLUDE (delivery_date, place) FROM cleaned_cards WHERE delivery_date IS NULL AND place = 1
