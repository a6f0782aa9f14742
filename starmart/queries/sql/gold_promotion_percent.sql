WITH as_fractions AS (
    SELECT * REPLACE (if(discount > 100, discount, discount * 0.01) AS discount) FROM silver_sales
)
SELECT transaction_id, total_value
FROM (WITH silver_sales AS (FROM as_fractions) FROM {{gold_promotion}})
