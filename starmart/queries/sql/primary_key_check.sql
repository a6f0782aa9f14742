SELECT entity, key_value, count(*) AS occurrences, count(DISTINCT variant) AS variants
FROM (
    SELECT 'sales' AS entity, transaction_id AS key_value,
           json_array(customer_id, product_id, product_name, category, price::VARCHAR, quantity,
                      discount, date, region) AS variant
    FROM sales_raw
    UNION ALL
    SELECT 'customers', nullif(regexp_extract(customer_id, 'C[0-9]+'), ''),
           json_array(customer_id, customer_name, email, region, join_date, loyalty_points)
    FROM customers_raw
    UNION ALL
    SELECT DISTINCT 'products', product_id, json_array(product_name, category) FROM silver_sales
)
GROUP BY 1, 2 HAVING count(*) > 1 OR key_value IS NULL
