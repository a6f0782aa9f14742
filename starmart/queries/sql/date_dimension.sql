SELECT day::DATE AS calendar_date, year(day)::INT AS year, quarter(day)::INT AS quarter,
       month(day)::INT AS month, strftime(day, '%Y-%m') AS sales_month
FROM (
    SELECT unnest(range(date_trunc('year', min(transaction_datetime)),
                        date_trunc('year', max(transaction_datetime)) + INTERVAL 1 YEAR,
                        INTERVAL 1 DAY)) AS day
    FROM gold_transactions
)
