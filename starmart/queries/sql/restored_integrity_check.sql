WITH gold_transactions AS (FROM restored_transactions), gold_customers AS (FROM restored_customers),
     gold_products AS (FROM restored_products)
FROM {{gold_integrity_check}}
