FROM (
    SELECT transaction_id, customer_id, product_id,
           customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM gold_customers)
               AS missing_customer,
           product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM gold_products)
               AS missing_product
    FROM silver_sales
)
WHERE missing_customer OR missing_product
