-- Promoting only what changed must give the facts of two full promotions.
WITH first_facts AS MATERIALIZED {{gold_promotion}},
first_customers AS MATERIALIZED {{customer_promotion}},
first_products AS MATERIALIZED {{product_dimension}},
loaded_sales AS MATERIALIZED {{sales_incremental_load}},
loaded_customers AS MATERIALIZED {{customer_upsert}}
FROM (
    WITH gold_transactions AS (FROM first_facts), gold_customers AS (FROM first_customers),
         gold_products AS (FROM first_products), silver_sales AS (FROM loaded_sales),
         silver_customers AS (FROM loaded_customers)
    FROM {{gold_promotion}}
)
