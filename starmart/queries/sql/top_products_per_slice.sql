SELECT region, sales_month,
       (row_number() OVER (PARTITION BY region, sales_month
                           ORDER BY sum(total_value) DESC, product_id))::INT AS row_no,
       product_id, product_name, sum(total_value)::DECIMAL(24, 2) AS total_revenue
FROM {{product_facts}} WHERE total_value IS NOT NULL
GROUP BY region, sales_month, product_id, product_name QUALIFY row_no <= 5
