SELECT transaction_id, client_id, amount, lower_quartile, upper_quartile, fence::DECIMAL(18, 2) AS threshold
FROM silver_transactions
JOIN (
    SELECT
        client_id,
        list(amount ORDER BY amount)[(count(*) + 3) // 4] AS lower_quartile,
        list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS upper_quartile,
        upper_quartile + 3 * (upper_quartile - lower_quartile)::DECIMAL(28, 2) AS fence
    FROM silver_transactions
    WHERE amount > 0
    GROUP BY client_id
    HAVING count(*) >= 20
) USING (client_id)
WHERE amount > fence
