-- Every raw client profile, with the value of each typed column beside its text.
SELECT
    *,
    TRY_CAST(regexp_extract(
        id,
        '^[ \t\r\n]*([+-]?\d+)(\.\d*)?[ \t\r\n]*$', 1
    ) AS BIGINT) AS read_id,
    TRY_CAST(regexp_extract(
        COLUMNS('^(current_age|retirement_age|birth_year|birth_month|credit_score|num_credit_cards)$'),
        '^[ \t\r\n]*([+-]?\d+)(\.\d*)?[ \t\r\n]*$', 1
    ) AS INTEGER) AS "read_\1",
    TRY_CAST(regexp_extract(
        COLUMNS('^(latitude|longitude)$'),
        '^[ \t\r\n]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t\r\n]*$', 1
    ) AS DOUBLE) AS "read_\1",
    TRY_CAST(regexp_extract(
        translate(COLUMNS('^(per_capita_income|yearly_income|total_debt)$'), '$,', ''),
        '^[ \t\r\n]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t\r\n]*$', 1
    ) AS DECIMAL(18, 2)) AS "read_\1"
FROM bronze_users
