WITH loaded_sales AS MATERIALIZED {{sales_load}}, loaded_customers AS MATERIALIZED {{customer_load}},
landed AS MATERIALIZED {{sales_landing}},
records AS (
    WITH sales_raw AS (FROM landed)
    SELECT file_name, record_no, transaction_id, dq_errors, row_number() OVER (
               PARTITION BY transaction_id, dq_errors
               ORDER BY insert_date DESC, file_name DESC, record_no DESC) AS newness
    FROM {{sales_validation}}
), fates AS (
    WITH silver_sales AS (FROM loaded_sales), silver_customers AS (FROM loaded_customers)
    SELECT transaction_id, checked.broken, checked.total_value, promoted
    FROM {{checked_sales}} AS checked LEFT JOIN {{promotable_sales}} USING (transaction_id)
)
SELECT file_name, record_no, transaction_id,
       CASE WHEN dq_errors <> '' THEN 'rejected' WHEN newness > 1 THEN 'superseded'
            WHEN promoted THEN 'booked' ELSE 'held' END AS outcome,
       CASE outcome WHEN 'rejected' THEN dq_errors
            WHEN 'held' THEN if(len(broken) = 0, 'orphan', array_to_string(list_sort(broken), '; '))
       END AS reason,
       if(outcome = 'booked', fates.total_value, NULL) AS total_value
FROM records LEFT JOIN fates USING (transaction_id)
