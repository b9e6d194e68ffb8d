SELECT
    merchant_id,
    count(DISTINCT card_id) FILTER (exposing) AS victim_cards,
    count(DISTINCT card_id) AS all_cards,
    victim_cards / all_cards AS victim_share,
    min(transaction_date) FILTER (exposing) AS first_exposure_date,
    max(transaction_date) FILTER (exposing) AS last_exposure_date
FROM (
    SELECT
        *,
        min(transaction_timestamp) FILTER (is_fraud) OVER (PARTITION BY card_id) AS first_fraud,
        transaction_timestamp < first_fraud AND transaction_timestamp >= first_fraud - INTERVAL 30 DAY AS exposing
    FROM labelled_transactions
)
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
HAVING victim_cards >= 2
