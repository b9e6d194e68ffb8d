-- Every raw transaction, with the value of each typed column beside its text.
SELECT
    * EXCLUDE (t),
    TRY_CAST(regexp_extract(
        COLUMNS('^(id|client_id|card_id|merchant_id)$'),
        '^[ \t\r\n]*([+-]?\d+)(\.\d*)?[ \t\r\n]*$', 1
    ) AS BIGINT) AS "read_\1",
    TRY_CAST(regexp_extract(
        mcc,
        '^[ \t\r\n]*([+-]?\d+)(\.\d*)?[ \t\r\n]*$', 1
    ) AS INTEGER) AS read_mcc,
    TRY_CAST(regexp_extract(
        translate(amount, '$,', ''),
        '^[ \t\r\n]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t\r\n]*$', 1
    ) AS DECIMAL(18, 2)) AS read_amount,
    CASE WHEN t.year != '' AND t.hour != '24' THEN
        TRY_CAST(
            t.year || '-' || coalesce(nullif(t.month, ''), '1') || '-' || coalesce(nullif(t.day, ''), '1')
            || ' ' || lpad(t.hour, 2, '0') || ':' || lpad(t.minute, 2, '0') || ':' || lpad(t.second, 2, '0')
            || left(t.fraction, 7) AS TIMESTAMP
        ) - to_minutes(coalesce(
            TRY_CAST(t.sign || '1' AS INTEGER)
            * (TRY_CAST(t.zone_hour AS INTEGER) * 60 + TRY_CAST(t.zone_minute AS INTEGER)), 0
        ))
    END AS read_date
FROM (
    SELECT *, regexp_extract(
        date,
        '^[ \t\r\n]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T](\d\d?)(?::(\d\d?)(?::(\d\d?)'
        || '(\.\d+)?(?:Z|([+-])(\d\d):(\d\d))?)?)?)?)?)?[ \t\r\n]*$',
        ['year', 'month', 'day', 'hour', 'minute', 'second', 'fraction', 'sign', 'zone_hour', 'zone_minute']
    ) AS t
    FROM bronze_transactions
)
