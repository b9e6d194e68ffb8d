SELECT
    rule_name,
    rule_order,
    count(*) FILTER (broken[rule_order]) AS violating_rows,
    count(*) FILTER (list_position(broken, true) = rule_order) AS first_reason_rows,
    count(*) FILTER (broken[rule_order] AND len([b FOR b IN broken IF b]) = 1) AS only_reason_rows
FROM (
    VALUES ('INVALID_TRANSACTION_ID', 1), ('INVALID_TRANSACTION_DATE', 2), ('MISSING_CLIENT_ID', 3),
        ('MISSING_CARD_ID', 4), ('INVALID_AMOUNT', 5), ('MISSING_MCC', 6),
        ('MISSING_TRANSACTION_METHOD', 7), ('INVALID_TRANSACTION_METHOD', 8)
) AS rules (rule_name, rule_order)
LEFT JOIN (
    SELECT [
        transaction_id IS NULL, transaction_timestamp IS NULL, client_id IS NULL, card_id IS NULL,
        amount IS NULL, mcc IS NULL, transaction_method IS NULL,
        NOT is_card_present AND transaction_method != 'Online Transaction'
    ] AS broken
    FROM cleaned_transactions
) ON true
GROUP BY ALL
