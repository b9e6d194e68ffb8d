SELECT
    file_name,
    CASE
        WHEN names IS NULL THEN 'EMPTY'
        WHEN len(absent) > 0 THEN 'MISSING_COLUMNS'
        WHEN len([name FOR name IN names IF name IN required]) > 12 THEN 'REPEATED_COLUMNS'
        WHEN len(names) > 12 THEN 'EXTRA_COLUMNS'
        WHEN names != required THEN 'REORDERED'
        ELSE 'OK'
    END AS status,
    status IN ('EXTRA_COLUMNS', 'REORDERED', 'OK') AS loadable,
    coalesce(array_to_string(absent, ','), '') AS missing_columns,
    record_count
FROM (
    SELECT *, [name FOR name IN required IF NOT coalesce(list_contains(names, name), false)] AS absent
    FROM (
        SELECT
            file_name,
            any_value([lower(field) FOR field IN fields]) FILTER (number = 1) AS names,
            count(*) FILTER (number > 1) AS record_count,
            ['id', 'date', 'client_id', 'card_id', 'amount', 'use_chip', 'merchant_id', 'merchant_city',
                'merchant_state', 'zip', 'mcc', 'errors'] AS required
        FROM bronze_transaction_files LEFT JOIN csv_lines USING (file_name)
        GROUP BY file_name
    )
)
