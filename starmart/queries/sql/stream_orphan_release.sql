SELECT transaction_id, customer_id, held_since, released_at
FROM (
    SELECT transaction_id, customer_id, min(insert_date) AS held_since
    FROM {{sales_validation}} WHERE dq_errors = '' GROUP BY 1, 2
) LEFT JOIN (
    SELECT customer_id, min(insert_date) AS released_at FROM {{customer_cleaning}} GROUP BY 1
) USING (customer_id)
WHERE released_at IS NULL OR released_at > held_since
