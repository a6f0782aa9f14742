SELECT calendar_date, coalesce(sum(total_value), 0)::DECIMAL(24, 2) AS daily_sales,
       (sum(daily_sales) OVER (PARTITION BY year(calendar_date) ORDER BY calendar_date))
           ::DECIMAL(24, 2) AS sales_ytd
FROM {{date_dimension}} LEFT JOIN gold_transactions ON transaction_datetime::DATE = calendar_date
WHERE calendar_date <= (SELECT max(transaction_datetime) FROM gold_transactions)
GROUP BY 1
