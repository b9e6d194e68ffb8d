WITH traits AS (
    SELECT
        date_trunc('month', transaction_date)::DATE AS month_start,
        unnest(['amount_digits', 'hour', 'transaction_method', 'mcc', 'has_transaction_error']) AS trait,
        unnest([
            length(floor(abs(amount))::VARCHAR)::VARCHAR, hour(transaction_timestamp)::VARCHAR,
            transaction_method, mcc::VARCHAR, has_transaction_error::VARCHAR
        ]) AS value
    FROM silver_transactions
), counts AS (
    SELECT month_start, trait, value, count(*) AS seen FROM traits GROUP BY ALL
), pairs AS (
    SELECT month_start, trait, coalesce(this.seen, 0) AS now, coalesce(last.seen, 0) AS before
    FROM counts this
    FULL JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM counts) last
        USING (month_start, trait, value)
), shares AS (
    SELECT *, (now + 0.5) / sum(now + 0.5) OVER alike AS p, (before + 0.5) / sum(before + 0.5) OVER alike AS q
    FROM pairs
    WINDOW alike AS (PARTITION BY month_start, trait)
)
SELECT
    month_start,
    trait,
    sum(now)::BIGINT AS row_count,
    sum(before)::BIGINT AS previous_row_count,
    sum((p - q) * ln(p / q)) AS stability_index,
    stability_index > 0.1 AS drifted
FROM shares
GROUP BY month_start, trait
HAVING row_count > 0 AND previous_row_count > 0
