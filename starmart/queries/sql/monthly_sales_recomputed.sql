SELECT (sales_month || '-01')::TIMESTAMP AS month_start,
       sum(exact_value)::DECIMAL(38, 4) AS total_sales
FROM {{product_facts}} GROUP BY 1
