WITH loaded_sales AS MATERIALIZED {{sales_load}}, loaded_customers AS MATERIALIZED {{customer_load}}
FROM (
    WITH silver_sales AS (FROM loaded_sales), silver_customers AS (FROM loaded_customers)
    SELECT region, category, count(*) AS transactions, count(DISTINCT customer_id) AS buyers,
           sum(total_value)::DECIMAL(24, 2) AS total_sales
    FROM {{gold_promotion}} JOIN {{product_dimension}} USING (product_id)
    GROUP BY 1, 2
)
