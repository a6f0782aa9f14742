SELECT sales_month, region, count(*) AS transactions, sum(total_value)::DECIMAL(24, 2) AS total_sales,
       min(transaction_datetime) AS first_sale, max(transaction_datetime) AS last_sale
FROM {{facts}} GROUP BY 1, 2
