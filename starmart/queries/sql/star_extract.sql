SELECT transaction_id, transaction_datetime, facts.region, customer_id, customer_name,
       buyer.region AS customer_region, join_date, loyalty_points, product_id, product_name,
       category, quantity, price, discount, total_value
FROM {{product_facts}} AS facts JOIN gold_customers AS buyer USING (customer_id)
