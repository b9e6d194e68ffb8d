SELECT
    card_id,
    (row_number() OVER by_card)::INTEGER AS version,
    delivery_date AS valid_from,
    lead(delivery_date) OVER by_card AS valid_to,
    card_type, credit_limit, expiry_date, card_on_dark_web
FROM (
    SELECT *, json_array(card_type, credit_limit::VARCHAR, expiry_date, card_on_dark_web) AS tracked
    FROM cleaned_cards
    WHERE card_id IS NOT NULL AND place = 1
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY card_id ORDER BY delivery_date NULLS FIRST)
)
WINDOW by_card AS (PARTITION BY card_id ORDER BY delivery_date NULLS FIRST)
