SELECT region, category, sum(total_value)::DECIMAL(24, 2) AS total_sales,
       (row_number() OVER (ORDER BY region, total_sales DESC NULLS FIRST, category))::INT AS row_no
FROM {{product_facts}} GROUP BY 1, 2
