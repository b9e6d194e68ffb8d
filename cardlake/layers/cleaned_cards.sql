-- Every raw card in the silver columns. Among those with one id and delivery date, the least has place 1.
SELECT *, row_number() OVER (
    PARTITION BY card_id, delivery_date
    ORDER BY client_id NULLS FIRST, card_brand NULLS FIRST, card_type NULLS FIRST,
        card_number_hash NULLS FIRST, expiry_date NULLS FIRST, has_chip NULLS FIRST,
        num_cards_issued NULLS FIRST, credit_limit NULLS FIRST, account_open_date NULLS FIRST,
        year_pin_last_changed NULLS FIRST, card_on_dark_web NULLS FIRST
) AS place
FROM (
    SELECT
        read_id AS card_id,
        read_client_id AS client_id,
        trim(nullif(card_brand, ''), ' ') AS card_brand,
        trim(nullif(card_type, ''), ' ') AS card_type,
        sha256(nullif(card_number, '')) AS card_number_hash,
        right(nullif(card_number, ''), 4) AS card_last_four,
        read_expires AS expiry_date,
        read_has_chip AS has_chip,
        read_num_cards_issued AS num_cards_issued,
        read_credit_limit AS credit_limit,
        read_acct_open_date AS account_open_date,
        read_year_pin_last_changed AS year_pin_last_changed,
        read_card_on_dark_web AS card_on_dark_web,
        delivery_date
    FROM parsed_cards
)
