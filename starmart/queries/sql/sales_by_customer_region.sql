SELECT buyer.region, category, sum(exact_value)::DECIMAL(38, 4) AS total_sales,
       (row_number() OVER (ORDER BY buyer.region, category))::INT AS row_no
FROM {{product_facts}} JOIN gold_customers AS buyer USING (customer_id) GROUP BY 1, 2
