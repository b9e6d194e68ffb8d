SELECT
    transaction_id,
    card_id,
    count(*) OVER (by_card RANGE INTERVAL 1 HOUR PRECEDING EXCLUDE GROUP) AS count_1h,
    count(*) OVER (by_card RANGE INTERVAL 24 HOUR PRECEDING EXCLUDE GROUP) AS count_24h,
    coalesce(sum(abs(amount)) OVER (by_card RANGE INTERVAL 24 HOUR PRECEDING EXCLUDE GROUP), 0)::DECIMAL(28, 2)
        AS value_24h,
    epoch_us(
        transaction_timestamp - max(transaction_timestamp) OVER (by_card RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
    ) // 1000000 AS seconds_since_previous,
    CASE WHEN merchant_id IS NOT NULL
        THEN rank() OVER (PARTITION BY card_id, merchant_id ORDER BY transaction_timestamp) = 1
    END AS new_merchant
FROM silver_transactions
WINDOW by_card AS (PARTITION BY card_id ORDER BY transaction_timestamp)
