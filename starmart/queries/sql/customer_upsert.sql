WITH winners AS {{newest_customers}}
SELECT winners.* REPLACE (coalesce(stored.insert_date, winners.insert_date) AS insert_date),
       TIMESTAMP '2026-04-01' AS update_date
FROM winners LEFT JOIN silver_customers AS stored USING (customer_id)
UNION ALL
FROM silver_customers ANTI JOIN winners USING (customer_id)
