-- The silver sales that meet the fact constraints, and whether a promotion takes them.
SELECT *, transaction_id IN (SELECT transaction_id FROM gold_transactions)
          OR (customer_id IN (SELECT customer_id FROM {{customer_promotion}})
              AND product_id IN (SELECT product_id FROM {{product_dimension}})) AS promoted
FROM {{checked_sales}} WHERE len(broken) = 0
