WITH loaded AS {{customer_load}},
retried AS (WITH silver_customers AS (FROM loaded) FROM {{promotable_sales}})
SELECT transaction_id, held.customer_id, held.total_value,
       if(retried.promoted, 'loaded', 'waiting') AS status
FROM {{promotable_sales}} AS held JOIN retried USING (transaction_id)
WHERE NOT held.promoted
