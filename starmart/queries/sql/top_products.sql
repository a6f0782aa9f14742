SELECT product_id, product_name, sum(total_value)::DECIMAL(24, 2) AS total_revenue,
       (row_number() OVER (ORDER BY total_revenue DESC, product_id))::INT AS row_no
FROM {{product_facts}} WHERE total_value IS NOT NULL
GROUP BY 1, 2 QUALIFY row_no <= 5
