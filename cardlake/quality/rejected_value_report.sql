WITH rejected AS (
    SELECT unnest(CASE
        WHEN read_id IS NULL THEN {reason: 'INVALID_TRANSACTION_ID', text: id}
        WHEN read_date IS NULL THEN {reason: 'INVALID_TRANSACTION_DATE', text: date}
        WHEN read_client_id IS NULL THEN {reason: 'MISSING_CLIENT_ID', text: client_id}
        WHEN read_card_id IS NULL THEN {reason: 'MISSING_CARD_ID', text: card_id}
        WHEN read_amount IS NULL THEN {reason: 'INVALID_AMOUNT', text: amount}
        WHEN read_mcc IS NULL THEN {reason: 'MISSING_MCC', text: mcc}
        WHEN coalesce(use_chip, '') = '' THEN {reason: 'MISSING_TRANSACTION_METHOD', text: use_chip}
        WHEN trim(use_chip, ' ') NOT IN ('Swipe Transaction', 'Chip Transaction', 'Online Transaction')
            THEN {reason: 'INVALID_TRANSACTION_METHOD', text: use_chip}
    END), delivery_date
    FROM parsed_transactions
)
SELECT
    reason AS rejection_reason,
    nullif(text, '') AS raw_value,
    count(*) AS row_count,
    min(delivery_date) AS first_delivery,
    max(delivery_date) AS last_delivery,
    row_number() OVER (PARTITION BY reason ORDER BY row_count DESC, raw_value NULLS FIRST)::INTEGER AS value_rank
FROM rejected
WHERE reason IS NOT NULL
GROUP BY reason, raw_value
QUALIFY value_rank <= 10
