SELECT DISTINCT ON (card_id)
    * EXCLUDE (delivery_date, place),
    delivery_date AS last_update_date,
    bool_and(delivery_date IS NOT NULL) OVER (PARTITION BY card_id) AS is_new
FROM cleaned_cards
WHERE card_id IS NOT NULL AND place = 1
ORDER BY delivery_date DESC NULLS LAST
