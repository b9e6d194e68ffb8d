WITH early AS (
    SELECT DISTINCT ON (transaction_id) * EXCLUDE (delivery_date, place)
    FROM valid_transactions
    WHERE delivery_date < DATE '2023-07-01'
    ORDER BY place
)
SELECT
    transaction_year,
    transaction_month,
    count(old) AS rows_before,
    count(new) AS rows_after,
    count(*) - count(old) AS added_ids,
    count(*) - count(new) AS removed_ids,
    count(*) FILTER (old != new) AS changed_ids,
    coalesce(sum(a.amount), 0)::DECIMAL(28, 2) AS net_amount_after
FROM (SELECT *, to_json(t) AS old FROM early t) b
FULL JOIN (SELECT *, to_json(t) AS new FROM silver_transactions t) a
    USING (transaction_id, transaction_year, transaction_month)
GROUP BY ALL
