WITH daily AS (
    SELECT delivery_date, count(*) AS row_count FROM bronze_transactions GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY))::DATE AS day FROM daily
), compared AS (
    SELECT
        day AS delivery_date,
        coalesce((SELECT row_count FROM daily d WHERE d.delivery_date = day), 0) AS row_count,
        (SELECT median(row_count) FROM daily d WHERE day - d.delivery_date IN (7, 14, 21, 28)) AS usual_count
    FROM calendar
)
SELECT *, CASE
    WHEN row_count = 0 THEN 'MISSING'
    WHEN row_count < usual_count / 2 THEN 'LOW'
    WHEN row_count > usual_count * 2 THEN 'HIGH'
    ELSE 'OK'
END AS status
FROM compared
