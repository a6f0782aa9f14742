WITH customers_raw AS {{customer_landing}}
SELECT * RENAME (insert_date AS last_insert_date) FROM {{newest_customers}}
