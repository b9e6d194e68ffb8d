SELECT
    transaction_date,
    transaction_method,
    count(*) FILTER (NOT late) AS on_time_count,
    coalesce(sum(abs(amount)) FILTER (NOT late), 0)::DECIMAL(28, 2) AS on_time_value,
    count(*) FILTER (late) AS late_count,
    coalesce(sum(abs(amount)) FILTER (late), 0)::DECIMAL(28, 2) AS late_value
FROM (SELECT *, delivery_date - transaction_date > 3 AS late FROM valid_transactions)
GROUP BY ALL
