SELECT
    *,
    CASE
        WHEN first_valid_on IS NULL THEN 'OPEN'
        WHEN first_valid_on <= first_rejected_on THEN 'ALREADY_LOADED'
        ELSE 'RESOLVED'
    END AS status,
    CASE WHEN status = 'RESOLVED' THEN (first_valid_on - first_rejected_on)::INTEGER END AS days_to_resolve
FROM (
    SELECT transaction_id, count(*) AS rejected_rows, min(delivery_date) AS first_rejected_on,
        first(rejection_reason ORDER BY delivery_date, rule_order) AS first_reason
    FROM cleaned_transactions JOIN mandatory_field_validation ON rejection_reason = rule_name
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
)
LEFT JOIN (
    SELECT transaction_id, min(delivery_date) AS first_valid_on FROM valid_transactions GROUP BY ALL
) USING (transaction_id)
