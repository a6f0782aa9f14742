WITH silver_sales AS (
    SELECT * EXCLUDE (total_value), transaction_datetime AS date FROM gold_transactions
), facts AS (
    SELECT count(*) FILTER ('customer_id_null' IN broken) AS customer_id_null,
           count(*) FILTER ('product_id_null' IN broken) AS product_id_null,
           count(*) FILTER ('quantity_null' IN broken) AS quantity_null,
           count(*) FILTER ('price_null' IN broken) AS price_null,
           count(*) FILTER ('date_null' IN broken) AS transaction_datetime_null,
           count(*) FILTER ('transaction_id_length' IN broken) AS transaction_id_length,
           count(*) FILTER ('customer_id_length' IN broken) AS customer_id_length,
           count(*) FILTER ('product_id_length' IN broken) AS product_id_length,
           count(*) FILTER ('region_length' IN broken) AS region_length,
           count(*) FILTER ('quantity_range' IN broken) AS quantity_range,
           count(*) FILTER ('discount_range' IN broken) AS discount_range,
           count(*) FILTER ('total_value_range' IN broken) AS total_value_range,
           count(*) FILTER (customer_id NOT IN (
               SELECT customer_id FROM gold_customers WHERE customer_id IS NOT NULL))
               AS customer_id_unknown,
           count(*) FILTER (product_id NOT IN (
               SELECT product_id FROM gold_products WHERE product_id IS NOT NULL))
               AS product_id_unknown,
           count(*) FILTER (copies <> 1) AS transaction_id_key
    FROM (
        SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) AS copies
        FROM {{checked_sales}}
    )
), customers AS (
    SELECT count(*) - count(customer_id) AS customer_id_null,
           count(*) - count(customer_name) AS customer_name_null,
           count(*) FILTER (length(customer_id) > 20) AS customer_id_length,
           count(*) FILTER (length(customer_name) > 255) AS customer_name_length,
           count(*) FILTER (length(email) > 255) AS email_length,
           count(*) FILTER (length(region) > 50) AS region_length,
           count(*) FILTER (copies <> 1) AS customer_id_key
    FROM (SELECT *, count(customer_id) OVER (PARTITION BY customer_id) AS copies FROM gold_customers)
), products AS (
    SELECT count(*) - count(product_id) AS product_id_null,
           count(*) - count(product_name) AS product_name_null,
           count(*) FILTER (length(product_id) > 20) AS product_id_length,
           count(*) FILTER (length(product_name) > 255) AS product_name_length,
           count(*) FILTER (length(category) > 100) AS category_length,
           count(*) FILTER (copies <> 1) AS product_id_key
    FROM (SELECT *, count(product_id) OVER (PARTITION BY product_id) AS copies FROM gold_products)
)
SELECT 'gold_transactions' AS table_name, * FROM facts UNPIVOT (violations FOR rule IN (COLUMNS(*)))
UNION ALL SELECT 'gold_customers', * FROM customers UNPIVOT (violations FOR rule IN (COLUMNS(*)))
UNION ALL SELECT 'gold_products', * FROM products UNPIVOT (violations FOR rule IN (COLUMNS(*)))
