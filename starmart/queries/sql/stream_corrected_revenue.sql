WITH silver_sales AS {{stream_sales_upsert}}
SELECT strftime(date, '%Y-%m') AS sales_month, region, count(*) AS transactions,
       sum(total_value)::DECIMAL(24, 2) AS total_sales
FROM {{checked_sales}} WHERE len(broken) = 0
GROUP BY 1, 2
