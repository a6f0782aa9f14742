SELECT insert_date, min(insert_date) OVER (PARTITION BY content) AS original_insert_date, batch_rows
FROM (
    SELECT insert_date, count(*) AS batch_rows,
           list_sort(list(json_array(transaction_id, customer_id, product_id, product_name, category,
                                     price::VARCHAR, quantity, discount, date, region))) AS content
    FROM sales_raw GROUP BY 1
)
QUALIFY insert_date > original_insert_date
