WITH sales AS (FROM {{promotable_sales}} WHERE promoted)
SELECT transaction_id, coalesce(stored.customer_id, sales.customer_id) AS customer_id,
       coalesce(stored.product_id, sales.product_id) AS product_id, sales.quantity, sales.discount,
       sales.price::DECIMAL(12, 2) AS price, sales.total_value, sales.region,
       sales.date AS transaction_datetime,
       coalesce(stored.insert_date, sales.insert_date) AS insert_date,
       TIMESTAMP '2026-04-01' AS update_date
FROM sales LEFT JOIN gold_transactions AS stored USING (transaction_id)
UNION ALL
FROM gold_transactions ANTI JOIN sales USING (transaction_id)
