SELECT sales_month, sum(total_value)::DECIMAL(24, 2) AS monthly_sales,
       (row_number() OVER (ORDER BY sales_month))::INT AS row_no
FROM {{facts}} GROUP BY 1
