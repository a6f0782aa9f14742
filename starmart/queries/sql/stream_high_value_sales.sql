WITH silver_sales AS (FROM {{sales_validation}} WHERE dq_errors = '')
SELECT DISTINCT transaction_id, customer_id, total_value, customer_name,
       gold_customers.region AS customer_region
FROM {{checked_sales}} LEFT JOIN gold_customers USING (customer_id)
WHERE total_value > 1000
