-- Every raw card, with the value of each typed column beside its text. Only updates have a delivery date.
SELECT
    *,
    TRY_CAST(regexp_extract(
        COLUMNS('^(id|client_id)$'),
        '^[ \t\r\n]*([+-]?\d+)(\.\d*)?[ \t\r\n]*$', 1
    ) AS BIGINT) AS "read_\1",
    TRY_CAST(regexp_extract(
        COLUMNS('^(num_cards_issued|year_pin_last_changed)$'),
        '^[ \t\r\n]*([+-]?\d+)(\.\d*)?[ \t\r\n]*$', 1
    ) AS INTEGER) AS "read_\1",
    TRY_CAST(regexp_extract(
        translate(credit_limit, '$,', ''),
        '^[ \t\r\n]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t\r\n]*$', 1
    ) AS DECIMAL(18, 2)) AS read_credit_limit,
    try_strptime(
        regexp_extract(COLUMNS('^(expires|acct_open_date)$'), '^\d\d/\d{4}$'), '%m/%Y'
    )::DATE AS "read_\1",
    MAP {'yes': true, 'no': false}[lower(trim(COLUMNS('^(has_chip|card_on_dark_web)$'), ' '))] AS "read_\1"
FROM (SELECT * FROM bronze_cards UNION ALL BY NAME SELECT * FROM bronze_card_updates)
