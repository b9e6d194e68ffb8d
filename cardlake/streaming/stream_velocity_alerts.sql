SELECT card_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS event_count
FROM (
    SELECT DISTINCT
        transaction_id, card_id, transaction_timestamp,
        time_bucket(INTERVAL 15 MINUTE, transaction_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM valid_transactions
)
GROUP BY card_id, window_start
HAVING count(*) >= 5
