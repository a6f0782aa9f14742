SELECT silver.* REPLACE (coalesce(gold.insert_date, silver.insert_date) AS insert_date,
                         TIMESTAMP '2026-04-01' AS update_date)
FROM silver_customers AS silver LEFT JOIN gold_customers AS gold USING (customer_id)
UNION ALL
FROM gold_customers ANTI JOIN silver_customers USING (customer_id)
