SELECT product_name, sum(exact_value)::DECIMAL(38, 4) AS total_revenue,
       (row_number() OVER (ORDER BY total_revenue DESC, product_name))::INT AS row_no
FROM {{product_facts}} WHERE exact_value IS NOT NULL
GROUP BY 1 QUALIFY row_no <= 5
