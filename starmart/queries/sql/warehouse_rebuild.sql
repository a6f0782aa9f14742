WITH silver_sales AS (SELECT *, TIMESTAMP '2026-04-01' AS update_date FROM {{stream_sales_upsert}})
SELECT strftime(date, '%Y-%m') AS sales_month, count(*) AS transactions,
       count(DISTINCT customer_id) AS buyers, count(DISTINCT product_id) AS products,
       sum(total_value)::DECIMAL(24, 2) AS total_sales
FROM {{checked_sales}}
WHERE len(broken) = 0 AND customer_id IN (SELECT customer_id FROM {{newest_customers}})
  AND product_id IN (SELECT product_id FROM {{product_candidates}})
GROUP BY 1
