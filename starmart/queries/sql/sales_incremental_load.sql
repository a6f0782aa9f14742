WITH judged AS {{unloaded_sales}}, winners AS {{newest_sales}}
SELECT winners.* EXCLUDE (first_insert_date, last_insert_date, versions),
       coalesce(silver_sales.insert_date, first_insert_date) AS insert_date,
       TIMESTAMP '2026-04-01' AS update_date
FROM winners LEFT JOIN silver_sales USING (transaction_id)
UNION ALL
FROM silver_sales ANTI JOIN winners USING (transaction_id)
